-- Puts a relation `cells` of order fields back together as cleaned rows, one per `record`.
SELECT * REPLACE (total_fee_display::DECIMAL(38, 9) AS total_fee_display,
                  total_pay_display::DECIMAL(38, 9) AS total_pay_display)
FROM (
    SELECT record, name, if(name LIKE 'total%', coalesce(as_amount, 0)::VARCHAR, as_text) AS cleaned
    FROM ${cleaned_cells}
)
PIVOT (min(cleaned) FOR name IN (
    order_id, sap_contract_type, sap_id, status, service_type, service_name, create_time, order_time,
    completed_time, pickup_city, pickup_address, dropoff_address, payment_method, total_fee_display,
    total_pay_display, store_name
))
