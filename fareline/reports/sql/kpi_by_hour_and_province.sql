WITH phones AS (SELECT order_id, list(customer_phone_number) AS phones FROM raw_mapping_all GROUP BY order_id)
SELECT ['province_hour', 'province', 'hour', 'all'][grouping(province, hour_of_day) + 1] AS level,
       province, hour_of_day,
       count(DISTINCT order_id) AS requests,
       count(DISTINCT order_id) FILTER (completed) AS completed_trips,
       count(DISTINCT order_id) FILTER (cancelled) AS cancelled_orders,
       count(DISTINCT sap_id) FILTER (completed) AS drivers,
       coalesce(list_unique(flatten(list(DISTINCT phones) FILTER (completed))), 0)::BIGINT AS customers_served,
       sum(total_fee_display) AS gmv
FROM ${typed_orders} LEFT JOIN phones USING (order_id)
GROUP BY CUBE (province, hour_of_day)
HAVING count(*) > 0
