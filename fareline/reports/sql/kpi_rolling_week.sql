WITH regional AS (FROM ${typed_orders} WHERE in_region AND created_at IS NOT NULL),
aged AS (
    SELECT ends.order_date, service_name, order_id, sap_id, completed, total_fee_display,
           ends.order_date - regional.order_date AS age
    FROM (SELECT DISTINCT order_date, service_name FROM regional) AS ends JOIN regional USING (service_name)
    WHERE age BETWEEN 0 AND 13
)
SELECT order_date, service_name,
       count(DISTINCT order_id) FILTER (age < 7) AS requests_7d,
       count(DISTINCT sap_id) FILTER (age < 7 AND completed) AS drivers_7d,
       sum(total_fee_display) FILTER (age < 7) AS gmv_7d,
       coalesce(sum(total_fee_display) FILTER (age >= 7), 0) AS gmv_prior_7d,
       gmv_7d::DOUBLE / nullif(gmv_prior_7d, 0)::DOUBLE - 1 AS gmv_change
FROM aged
GROUP BY order_date, service_name
