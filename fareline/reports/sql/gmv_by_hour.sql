SELECT hour_of_day, count(DISTINCT order_id) AS requests, sum(total_fee_display) AS gmv,
       gmv::DOUBLE / nullif(sum(gmv) OVER (), 0)::DOUBLE AS gmv_share
FROM ${typed_orders}
WHERE in_region
GROUP BY hour_of_day
