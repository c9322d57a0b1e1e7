WITH located AS ${located_orders},
counts AS (
    SELECT hex_id, hour_of_day,
           (SELECT count(DISTINCT order_id) FROM located
            WHERE pickup_hex = hex_id AND located.hour_of_day = grid.hour_of_day) AS requests,
           (SELECT count(DISTINCT order_id) FROM located
            WHERE pickup_hex = hex_id AND located.hour_of_day = grid.hour_of_day AND cancelled) AS cancelled_orders,
           (SELECT count(DISTINCT order_id) FROM located
            WHERE dropoff_hex = hex_id AND located.hour_of_day = grid.hour_of_day AND completed) AS arrivals
    FROM (SELECT hex_id, unnest(range(24))::INTEGER AS hour_of_day FROM hex_code) AS grid
)
SELECT own.*, sum(near.requests)::BIGINT AS nearby_requests
FROM counts AS own
JOIN ${neighbour_cells} USING (hex_id)
JOIN counts AS near ON near.hex_id = near_id AND near.hour_of_day = own.hour_of_day
GROUP BY ALL
