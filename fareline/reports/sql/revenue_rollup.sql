SELECT CASE grouping(order_month, order_date, service_name)
           WHEN 0 THEN 'service_day' WHEN 1 THEN 'day' WHEN 3 THEN 'month' ELSE 'total' END AS level,
       order_month, order_date, service_name,
       sum(total_fee_display) AS gmv,
       sum(total_fee_display - total_pay_display) AS discount_amount,
       coalesce(sum(total_pay_display) FILTER (completed), 0) AS net_revenue
FROM (SELECT *, date_trunc('month', order_date)::DATE AS order_month FROM ${typed_orders} WHERE in_region)
GROUP BY ROLLUP (order_month, order_date, service_name)
HAVING count(*) > 0
