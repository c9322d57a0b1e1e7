SELECT DISTINCT ON (order_id) * EXCLUDE (exported_at) RENAME (discount AS discount_amount)
FROM (FROM ${preferred_mapping} UNION ALL BY NAME FROM ${cleaned_mapping_feed})
ORDER BY order_id, cancel_reason DESC, exported_at DESC NULLS LAST, record_id DESC
