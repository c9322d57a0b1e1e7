SELECT order_id, sap_contract_type, sap_id, status, service_type, service_name, payment_method,
       province AS pickup_city, pickup_address, dropoff_address, created_at, ordered_at, completed_at,
       total_fee_display AS gmv_raw, total_pay_display AS real_pay_raw, platform, discount, tip_amount,
       cancel_key, cancel_by, cancel_reason, customer_phone_number
FROM ${typed_orders} LEFT JOIN raw_mapping_all USING (order_id)
WHERE in_region
