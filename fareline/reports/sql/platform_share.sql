SELECT platform, count(DISTINCT order_id) AS requests, requests / sum(requests) OVER () AS share,
       count(DISTINCT customer_phone_number) AS customers
FROM ${fact_orders}
GROUP BY platform
