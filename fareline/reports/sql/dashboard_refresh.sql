WITH regional AS (FROM ${typed_orders} WHERE in_region)
SELECT count(DISTINCT order_id) AS requests,
       count(DISTINCT order_id) FILTER (completed) AS completed_trips,
       count(DISTINCT order_id) FILTER (cancelled) AS cancelled_orders,
       coalesce(sum(total_fee_display), 0) AS gmv,
       coalesce(sum(total_fee_display - total_pay_display), 0) AS discount_amount,
       coalesce(sum(total_pay_display) FILTER (completed), 0) AS net_revenue,
       (sum(total_fee_display) FILTER (completed))::DOUBLE / nullif(completed_trips, 0) AS aov,
       (SELECT count(DISTINCT customer_phone_number) FILTER (completed)
                   / nullif(count(DISTINCT customer_phone_number), 0)
        FROM regional JOIN raw_mapping_all USING (order_id)) AS ucr
FROM regional
