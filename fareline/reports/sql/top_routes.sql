WITH routes AS (
    SELECT province, pickup_address, dropoff_address, count(DISTINCT order_id) AS trips
    FROM ${typed_orders}
    WHERE completed AND pickup_address != '' AND dropoff_address != ''
    GROUP BY ALL
)
SELECT province,
       row_number() OVER (PARTITION BY province ORDER BY trips DESC, pickup_address, dropoff_address)::INTEGER
           AS route_rank,
       pickup_address, dropoff_address, trips
FROM routes
QUALIFY route_rank <= 10
