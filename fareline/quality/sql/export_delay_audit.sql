WITH raw_orders_all AS ${cleaned_order_feed},
delays AS (
    SELECT exported_at::DATE AS export_date, floor(date_sub('second', created_at, exported_at) / 60)::BIGINT AS delay
    FROM ${typed_orders}
    WHERE created_at IS NOT NULL
),
sorted AS (SELECT export_date, list(delay ORDER BY delay) AS delays FROM delays GROUP BY ALL)
SELECT export_date, len(delays) AS records, list_avg(delays) AS mean_minutes,
       delays[(records * 50 + 99) // 100] AS p50_minutes,
       delays[(records * 90 + 99) // 100] AS p90_minutes,
       delays[(records * 99 + 99) // 100] AS p99_minutes,
       delays[records] AS max_minutes
FROM sorted
