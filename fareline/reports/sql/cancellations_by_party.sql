SELECT week_start, cancel_by, cancel_key, driver_found, count(*) AS cancelled_orders, sum(fee) AS lost_gmv
FROM (
    SELECT week_start, cancel_by, cancel_key, sap_id != '' AS driver_found, order_id, max(total_fee_display) AS fee
    FROM ${typed_orders} LEFT JOIN raw_mapping_all USING (order_id)
    WHERE in_region AND cancelled
    GROUP BY ALL
)
GROUP BY ALL
