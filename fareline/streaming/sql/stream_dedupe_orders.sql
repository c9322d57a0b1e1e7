SELECT DISTINCT * EXCLUDE (record_id, exported_at) FROM ${cleaned_order_feed}
