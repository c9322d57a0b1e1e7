WITH raw_orders_all AS ${latest_order_records}
SELECT date_trunc('hour', created_at) AS hour_start, service_name, count(*) AS requests,
       count(*) FILTER (completed) AS completed_trips, count(*) FILTER (cancelled) AS cancelled_orders,
       sum(total_fee_display) AS gmv
FROM ${typed_orders}
GROUP BY ALL
