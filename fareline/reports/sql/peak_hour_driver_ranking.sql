WITH driven AS (FROM ${typed_orders} WHERE in_region AND completed AND created_at IS NOT NULL AND sap_id != ''),
peak_hours AS (SELECT hour_of_day FROM driven GROUP BY 1 ORDER BY sum(total_fee_display) DESC, hour_of_day LIMIT 4)
SELECT week_start, sap_id, count(DISTINCT order_id) AS trips,
       count(DISTINCT order_id) FILTER (in_peak) AS peak_trips,
       coalesce(sum(total_fee_display) FILTER (in_peak), 0) AS peak_gmv,
       rank() OVER (PARTITION BY week_start ORDER BY peak_trips DESC) AS peak_rank
FROM (SELECT *, hour_of_day IN (FROM peak_hours) AS in_peak FROM driven)
GROUP BY week_start, sap_id
