WITH trips AS (
    SELECT DISTINCT order_id, ordered_at, completed_at
    FROM ${typed_orders}
    WHERE in_region AND completed AND ordered_at < completed_at
),
starts AS (
    SELECT ordered_at::DATE AS trip_date, ordered_at,
           (SELECT count(*) FROM trips AS other
            WHERE other.ordered_at <= own.ordered_at AND own.ordered_at < other.completed_at) AS under_way
    FROM trips AS own
)
SELECT trip_date, count(*) AS trips_started, max(under_way) AS peak_trips,
       first(ordered_at ORDER BY under_way DESC, ordered_at) AS peak_at
FROM starts
GROUP BY trip_date
