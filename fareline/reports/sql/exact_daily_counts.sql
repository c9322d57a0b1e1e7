-- The counts that approx_daily_counts estimates.
SELECT province, order_date, count(DISTINCT order_id) AS requests,
       count(DISTINCT order_id) FILTER (completed) AS completed_trips,
       count(DISTINCT order_id) FILTER (cancelled) AS cancelled_orders,
       count(DISTINCT customer_phone_number) FILTER (completed) AS customers_served,
       count(DISTINCT sap_id) FILTER (completed) AS drivers
FROM ${typed_orders} LEFT JOIN raw_mapping_all USING (order_id)
GROUP BY ALL
