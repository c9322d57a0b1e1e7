SELECT order_id, total_fee_display - total_pay_display AS implied_discount,
       min(discount) AS recorded_min, max(discount) AS recorded_max, implied_discount - recorded_max AS difference
FROM raw_orders_all JOIN raw_mapping_all USING (order_id)
WHERE order_id != ''
GROUP BY 1, 2
HAVING NOT bool_or(discount = total_fee_display - total_pay_display)
