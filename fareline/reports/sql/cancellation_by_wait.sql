WITH requests AS (SELECT DISTINCT * FROM trial_requests),
stages AS (
    SELECT *, 'match' AS stage, requested_at AS began, matched_at AS success FROM requests
    UNION ALL
    SELECT *, 'pickup', matched_at, picked_up_at FROM requests
),
waits AS (
    SELECT service_name, stage, epoch_us(least(success, cancelled_at)) - epoch_us(began) AS micros,
           CASE WHEN success <= coalesce(cancelled_at, success) THEN 'success'
                WHEN cancel_by = 'CUSTOMER' THEN 'customer' ELSE 'other' END AS ending
    FROM stages WHERE micros >= 0
),
minutes AS (
    SELECT service_name, stage, micros // 60000000 AS wait_minute,
           sum(count(*)) OVER (PARTITION BY service_name, stage ORDER BY wait_minute DESC)::BIGINT AS waiting,
           count(*) FILTER (ending = 'success') AS succeeded,
           count(*) FILTER (ending = 'customer') AS customer_cancels,
           count(*) FILTER (ending = 'other') AS other_cancels
    FROM waits GROUP BY service_name, stage, wait_minute
)
SELECT *, customer_cancels / waiting AS cancel_hazard,
       product(1 - cancel_hazard) OVER (PARTITION BY service_name, stage ORDER BY wait_minute) AS patience
FROM minutes
