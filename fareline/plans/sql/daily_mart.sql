WITH totals AS (
    SELECT order_date, province AS pickup_city, service_name,
           count(DISTINCT order_id) AS requests,
           count(DISTINCT order_id) FILTER (completed) AS trips,
           count(DISTINCT order_id) FILTER (cancelled) AS cancellations,
           count(DISTINCT customer_phone_number) FILTER (completed) AS customers,
           count(DISTINCT sap_id) FILTER (completed) AS drivers,
           sum(total_fee_display) AS gmv,
           -- In billionths, because DuckDB divides decimals as doubles.
           replace((sum(total_fee_display) FILTER (completed))::VARCHAR, '.', '')::HUGEINT AS completed_gmv
    FROM ${typed_orders} LEFT JOIN raw_mapping_all USING (order_id)
    WHERE in_region
    GROUP BY ALL
)
SELECT order_date, pickup_city, service_name, requests AS total_requests, trips AS total_completed_trips,
       trips / requests AS pct_orders_completed, cancellations / requests AS pct_orders_canceled,
       customers AS unique_completed_requests, gmv AS total_gmv, trips / nullif(drivers, 0) AS tpd_chuan_orders,
       (sign(completed_gmv) * ((2 * abs(completed_gmv) + trips) // (2 * nullif(trips, 0))))::DECIMAL(38, 0)
           * 0.000000001 AS aov_completed
FROM totals
