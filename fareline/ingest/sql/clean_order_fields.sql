SELECT * EXCLUDE (exported_at) FROM ${cleaned_order_feed}
