SELECT week_start, sap_contract_type, count(DISTINCT (order_date, order_id)) AS completed_trips,
       count(DISTINCT sap_id) AS drivers, count(DISTINCT (order_date, sap_id)) AS driver_days,
       completed_trips / driver_days AS trips_per_day
FROM ${typed_orders}
WHERE in_region AND completed AND created_at IS NOT NULL
GROUP BY week_start, sap_contract_type
