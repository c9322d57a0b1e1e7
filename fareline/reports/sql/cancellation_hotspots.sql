WITH RECURSIVE hot AS (
    SELECT pickup_hex AS hex_id, count(DISTINCT order_id) AS requests,
           count(DISTINCT order_id) FILTER (cancelled) AS cancelled_orders
    FROM ${located_orders}
    WHERE pickup_hex IS NOT NULL
    GROUP BY pickup_hex
    QUALIFY requests >= 5
        AND 4 * cancelled_orders * sum(requests) OVER () >= 5 * requests * sum(cancelled_orders) OVER ()
),
steps AS (FROM ${neighbour_cells} WHERE near_id IN (SELECT hex_id FROM hot)),
reached (origin, hex_id) AS (
    SELECT hex_id, hex_id FROM hot
    UNION
    SELECT origin, near_id FROM reached JOIN steps USING (hex_id)
)
SELECT hot.*, min(origin) AS area_id, count(*) AS area_cells FROM hot JOIN reached USING (hex_id) GROUP BY ALL
