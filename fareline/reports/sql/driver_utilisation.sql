WITH spans AS (
    SELECT DISTINCT sap_id, ordered_at::DATE AS work_date, order_id, epoch(ordered_at)::BIGINT AS starts,
           epoch(completed_at)::BIGINT AS ends
    FROM ${typed_orders}
    WHERE completed AND sap_id != '' AND ordered_at < completed_at
),
stretches AS (
    SELECT sap_id, work_date, lead(instant) OVER in_order - instant AS length,
           sum(sum(change)) OVER in_order > 0 AS busy
    FROM (SELECT sap_id, work_date, unnest([starts, ends]) AS instant, unnest([1, -1]) AS change FROM spans)
    GROUP BY sap_id, work_date, instant
    WINDOW in_order AS (PARTITION BY sap_id, work_date ORDER BY instant)
),
coverage AS (
    SELECT sap_id, work_date, sum(length)::BIGINT AS span_seconds, sum(if(busy, length, 0))::BIGINT AS busy_seconds,
           max(if(busy, 0, length)) AS longest_idle_seconds
    FROM stretches
    GROUP BY ALL
),
counts AS (
    SELECT sap_id, work_date, count(*) AS trips,
           count(*) FILTER (
               (SELECT count(*) FROM spans AS other
                WHERE other.sap_id = own.sap_id AND other.work_date = own.work_date
                  AND other.starts < own.ends AND own.starts < other.ends) > 1
           ) AS overlapping_trips
    FROM spans AS own
    GROUP BY sap_id, work_date
)
SELECT sap_id, work_date, trips, span_seconds, busy_seconds, longest_idle_seconds, overlapping_trips,
       busy_seconds / span_seconds AS utilisation
FROM counts JOIN coverage USING (sap_id, work_date)
