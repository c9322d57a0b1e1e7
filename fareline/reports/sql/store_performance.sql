WITH orders AS (
    SELECT store_name, bool_or(completed) AS completed, bool_or(cancelled) AS cancelled,
           min(total_pay_display) FILTER (completed) AS paid
    FROM ${typed_orders}
    WHERE store_name != ''
    GROUP BY store_name, order_id
)
SELECT store_name, count(*) AS requests,
       count(*) FILTER (completed) AS completed_trips,
       count(*) FILTER (cancelled) AS cancelled_orders,
       coalesce(sum(paid), 0) AS net_revenue,
       cancelled_orders / requests AS cancel_rate,
       rank() OVER (ORDER BY completed_trips DESC) AS store_rank
FROM orders
GROUP BY store_name
