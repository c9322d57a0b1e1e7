SELECT order_id, status, sap_id, first_seen_at, exported_at AS last_seen_at,
       date_sub('second', exported_at, (SELECT max(exported_at) FROM order_feed)) AS silent_seconds
FROM ${latest_order_records}
WHERE status IN ('FINDING_DRIVER', 'IN_PROGRESS')
