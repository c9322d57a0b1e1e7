WITH incoming AS (SELECT * EXCLUDE (record_id, exported_at, first_seen_at) FROM ${latest_order_records})
SELECT *, 'kept' AS change_type FROM raw_orders_all ANTI JOIN incoming USING (order_id)
UNION ALL
SELECT *, if(order_id IN (SELECT order_id FROM raw_orders_all), 'updated', 'inserted') FROM incoming
