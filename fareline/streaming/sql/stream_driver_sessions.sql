WITH raw_orders_all AS ${cleaned_order_feed},
assigned AS (FROM ${typed_orders} WHERE sap_id != '' AND ordered_at IS NOT NULL),
openings AS (
    SELECT sap_id, ordered_at AS first_order_at
    FROM (SELECT DISTINCT sap_id, ordered_at FROM assigned)
    QUALIFY coalesce(
        ordered_at - lag(ordered_at) OVER (PARTITION BY sap_id ORDER BY ordered_at) > INTERVAL 3600 SECONDS, true)
)
SELECT assigned.sap_id, first_order_at, max(ordered_at) AS last_order_at, count(DISTINCT order_id) AS n_orders,
       count(DISTINCT order_id) FILTER (completed) AS completed_trips
FROM assigned ASOF JOIN openings ON assigned.sap_id = openings.sap_id AND ordered_at >= first_order_at
GROUP BY ALL
