-- Puts a relation `cells` of mapping fields back together as cleaned rows, one per `record`.
SELECT * REPLACE (discount::DECIMAL(38, 9) AS discount, tip_amount::DECIMAL(38, 9) AS tip_amount)
FROM (
    SELECT record, name,
           if(name IN ('discount', 'tip_amount'), coalesce(as_amount, 0)::VARCHAR, as_text) AS cleaned
    FROM ${cleaned_cells}
)
PIVOT (min(cleaned) FOR name IN (
    order_id, platform, customer_phone_number, discount, tip_amount, cancel_reason, cancel_key, cancel_by
))
