WITH trips AS (
    SELECT DISTINCT order_id, pickup_hex AS hex_id, service_name, date_diff('second', created_at, ordered_at) AS wait
    FROM ${located_orders}
    WHERE completed AND created_at <= ordered_at AND pickup_hex IS NOT NULL
),
sorted AS (SELECT hex_id, service_name, list(wait ORDER BY wait) AS waits FROM trips GROUP BY ALL)
SELECT hex_id, service_name, len(waits) AS trips, list_avg(waits) AS mean_seconds,
       waits[(trips * 50 + 99) // 100] AS p50_seconds,
       waits[(trips * 90 + 99) // 100] AS p90_seconds,
       waits[(trips * 99 + 99) // 100] AS p99_seconds
FROM sorted
