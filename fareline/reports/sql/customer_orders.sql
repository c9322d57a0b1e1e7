-- The dated order rows with each mapping row that names their customer.
SELECT *
FROM ${typed_orders} JOIN raw_mapping_all USING (order_id)
WHERE order_id != '' AND customer_phone_number != '' AND created_at IS NOT NULL
