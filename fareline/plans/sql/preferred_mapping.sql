SELECT DISTINCT ON (order_id) *
FROM raw_mapping_all
ORDER BY order_id, cancel_reason DESC, platform DESC, customer_phone_number DESC, discount DESC, tip_amount DESC,
         cancel_key DESC, cancel_by DESC
