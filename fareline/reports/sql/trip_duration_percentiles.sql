WITH trips AS (
    SELECT DISTINCT order_id, service_name, ordered_at, hour(ordered_at)::INTEGER AS hour_of_day,
           date_diff('second', ordered_at, completed_at) AS duration
    FROM ${typed_orders}
    WHERE completed AND ordered_at < completed_at
),
sorted AS (SELECT service_name, hour_of_day, list(duration ORDER BY duration) AS durations FROM trips GROUP BY ALL)
SELECT service_name, hour_of_day, len(durations) AS trips, list_avg(durations) AS mean_seconds,
       durations[(trips * 50 + 99) // 100] AS p50_seconds,
       durations[(trips * 90 + 99) // 100] AS p90_seconds,
       durations[(trips * 99 + 99) // 100] AS p99_seconds
FROM sorted
