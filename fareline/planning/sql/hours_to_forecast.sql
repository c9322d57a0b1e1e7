-- The hours that hourly_demand_forecast covers, with the flat forecast that it has to beat.
WITH demand AS (
    SELECT service_name, date_trunc('hour', created_at) AS hour_start, count(DISTINCT order_id) AS requests
    FROM ${typed_orders}
    WHERE in_region
    GROUP BY ALL
),
grid AS (
    SELECT service_name, sum(requests) / (56 * 24) AS flat_forecast,
           unnest(range(TIMESTAMP '2026-03-02', TIMESTAMP '2026-03-09', INTERVAL 1 HOUR)) AS hour_start
    FROM demand
    WHERE demand.hour_start::DATE BETWEEN DATE '2026-01-05' AND DATE '2026-03-01'
    GROUP BY service_name
)
SELECT service_name, hour_start, coalesce(requests, 0) AS actual, flat_forecast
FROM grid LEFT JOIN demand USING (service_name, hour_start)
