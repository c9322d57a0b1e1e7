SELECT * FROM raw_orders_all
UNION ALL
SELECT * EXCLUDE (record_id, exported_at) FROM ${cleaned_order_feed}
