WITH entries AS (
    SELECT DISTINCT ON (sap_id, updated_at) *
    FROM driver_info
    WHERE updated_at IS NOT NULL
    ORDER BY sap_id, updated_at, record_id DESC
)
SELECT week_start, depot, contract_type, count(DISTINCT order_id) AS completed_trips,
       count(DISTINCT trips.sap_id) AS drivers, sum(total_fee_display) AS gmv, sum(total_pay_display) AS net_revenue
FROM (FROM ${typed_orders} WHERE completed AND sap_id != '' AND created_at IS NOT NULL) AS trips
ASOF LEFT JOIN entries ON trips.sap_id = entries.sap_id AND trips.created_at >= entries.updated_at
GROUP BY ALL
