-- The counts that approx_active_customers estimates.
WITH active AS (
    SELECT DISTINCT created_at::DATE AS active_on, customer_phone_number AS phone
    FROM ${fact_orders}
    WHERE status = 'COMPLETED' AND created_at IS NOT NULL AND customer_phone_number IS NOT NULL
)
SELECT order_date, count(DISTINCT phone) FILTER (order_date = active_on) AS customers_1d,
       count(DISTINCT phone) FILTER (order_date - active_on < 7) AS customers_7d,
       count(DISTINCT phone) AS customers_28d
FROM (SELECT DISTINCT active_on AS order_date FROM active) JOIN active ON order_date - active_on BETWEEN 0 AND 27
GROUP BY order_date
