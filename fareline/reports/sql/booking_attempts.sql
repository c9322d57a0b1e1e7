WITH requests AS ${customer_orders},
instants AS (
    SELECT *, coalesce(created_at - lag(created_at) OVER same_place > INTERVAL 900 SECONDS, true) AS opens
    FROM (SELECT DISTINCT customer_phone_number, pickup_address, created_at FROM requests)
    WINDOW same_place AS (PARTITION BY customer_phone_number, pickup_address ORDER BY created_at)
),
attempts AS (
    SELECT *, max(created_at) FILTER (opens)
              OVER (PARTITION BY customer_phone_number, pickup_address ORDER BY created_at) AS first_request_at
    FROM instants
)
SELECT customer_phone_number, pickup_address, first_request_at, max(created_at) AS last_request_at,
       count(DISTINCT order_id) AS requests, count(DISTINCT order_id) FILTER (cancelled) AS cancelled_orders,
       CASE WHEN NOT bool_or(completed) THEN 'lost'
            WHEN min(created_at) FILTER (completed) = first_request_at THEN 'served_first_try'
            ELSE 'served_after_retry' END AS outcome
FROM requests JOIN attempts USING (customer_phone_number, pickup_address, created_at)
GROUP BY customer_phone_number, pickup_address, first_request_at
