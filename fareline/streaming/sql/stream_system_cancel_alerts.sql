WITH windowed AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTES, exported_at) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM ${cleaned_mapping_feed}
    WHERE order_id != ''
)
SELECT window_start, count(DISTINCT order_id) AS n_orders,
       count(DISTINCT order_id) FILTER (cancel_by = 'SYSTEM') AS system_cancels,
       count(DISTINCT order_id) FILTER (cancel_reason = 'system_partner') AS partner_cancels,
       system_cancels >= 2 AND system_cancels * 10 >= n_orders AS alert
FROM windowed
GROUP BY window_start
