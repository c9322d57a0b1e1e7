WITH mart AS (FROM ${daily_mart} WHERE order_date IS NOT NULL),
calendar AS (
    SELECT DISTINCT order_date + 7 * weeks::INTEGER AS order_date, service_name
    FROM mart, range(5) AS later(weeks)
    WHERE EXISTS (
        FROM mart AS other WHERE other.order_date - (mart.order_date + 7 * weeks::INTEGER) BETWEEN 0 AND 28
    )
),
figures AS (
    FROM (
        SELECT order_date, service_name, coalesce(total_requests, 0) AS requests, requests::DOUBLE AS total_requests,
               pct_orders_completed, aov_completed::DOUBLE AS aov_completed
        FROM calendar LEFT JOIN mart USING (order_date, service_name)
    ) UNPIVOT INCLUDE NULLS (value FOR figure IN (total_requests, pct_orders_completed, aov_completed))
)
SELECT today.order_date, service_name, figure, today.value, median(past.value) AS usual,
       today.value / nullif(usual, 0) - 1 AS change,
       coalesce(avg(past.requests) >= 30 AND abs(change) > 0.4, false) AS unusual
FROM figures AS today JOIN figures AS past USING (service_name, figure)
WHERE today.order_date - past.order_date IN (7, 14, 21, 28)
GROUP BY today.order_date, service_name, figure, today.value
HAVING count(past.value) >= 2
