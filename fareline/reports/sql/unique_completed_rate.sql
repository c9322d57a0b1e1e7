SELECT created_at::DATE AS order_date, count(DISTINCT customer_phone_number) AS requesters,
       count(DISTINCT customer_phone_number) FILTER (status = 'COMPLETED') AS served,
       requesters - served AS unserved, served / nullif(requesters, 0) AS ucr
FROM ${fact_orders}
GROUP BY 1
