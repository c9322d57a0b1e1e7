WITH keyed AS (
    SELECT * REPLACE (if(list_contains(${missing_tokens}, order_id), NULL, order_id) AS order_id) FROM order_feed
)
SELECT record_id, exported_at, order_id, status, create_time, total_fee_display,
       count(*) OVER (PARTITION BY order_id) - 1 AS repeats_dropped
FROM keyed
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY exported_at, record_id) = 1
