SELECT payment_method, count(DISTINCT order_id) AS requests, requests / sum(requests) OVER () AS share,
       count(DISTINCT order_id) FILTER (cancelled) AS cancelled_orders, cancelled_orders / requests AS cancel_rate
FROM ${typed_orders}
WHERE in_region
GROUP BY payment_method
