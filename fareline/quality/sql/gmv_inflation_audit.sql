WITH weighted AS (
    SELECT *, greatest((SELECT count(*) FROM raw_mapping_all AS m WHERE m.order_id = o.order_id), 1) AS weight
    FROM ${typed_orders} AS o
    WHERE in_region
)
SELECT order_date, count(*) AS order_rows, sum(weight)::BIGINT AS joined_rows,
       count(DISTINCT order_id) FILTER (weight > 1) AS orders_affected,
       sum(total_fee_display) AS gmv_orders, sum(total_fee_display * weight) AS gmv_joined,
       gmv_joined - gmv_orders AS gmv_excess
FROM weighted
GROUP BY order_date
