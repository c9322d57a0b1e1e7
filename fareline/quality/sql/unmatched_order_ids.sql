SELECT order_id, 'no_mapping' AS problem, count(*) AS n_records, sum(total_fee_display) AS amount
FROM raw_orders_all ANTI JOIN raw_mapping_all USING (order_id) GROUP BY order_id
UNION ALL
SELECT order_id, 'no_order', count(*), sum(discount)
FROM raw_mapping_all ANTI JOIN raw_orders_all USING (order_id) GROUP BY order_id
