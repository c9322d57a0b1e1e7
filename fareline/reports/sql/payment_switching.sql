WITH trips AS (
    SELECT DISTINCT ON (customer_phone_number, order_id) *
    FROM ${customer_orders}
    WHERE completed
    ORDER BY customer_phone_number, order_id, created_at, payment_method
),
switches AS (
    SELECT customer_phone_number, payment_method AS to_method,
           lag(payment_method) OVER (PARTITION BY customer_phone_number ORDER BY created_at, order_id) AS from_method
    FROM trips
)
SELECT from_method, to_method, count(*) AS moves, count(DISTINCT customer_phone_number) AS customers,
       moves / sum(moves) OVER (PARTITION BY from_method) AS share
FROM switches
WHERE from_method IS NOT NULL
GROUP BY from_method, to_method
