SELECT DISTINCT ON (order_id) *, min(exported_at) OVER (PARTITION BY order_id) AS first_seen_at
FROM ${cleaned_order_feed}
WHERE order_id != ''
ORDER BY order_id, exported_at DESC, record_id DESC
