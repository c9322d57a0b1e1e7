SELECT shift_date, shift_code, count(DISTINCT order_id) AS requests,
       count(DISTINCT order_id) FILTER (completed) AS completed_trips,
       coalesce(sum(total_fee_display), 0) AS gmv,
       count(DISTINCT sap_id) FILTER (completed AND sap_id != '') AS working_drivers,
       count(signed_up) AS registered_drivers,
       requests / nullif(registered_drivers, 0) AS requests_per_driver
FROM (FROM ${shift_orders} UNION ALL BY NAME FROM ${shift_sign_ups})
GROUP BY shift_date, shift_code
