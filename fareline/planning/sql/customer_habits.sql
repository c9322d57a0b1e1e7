-- The figures by which customer_segments groups customers.
SELECT customer_phone_number, count(DISTINCT order_id) AS requests,
       count(DISTINCT order_id) FILTER (status = 'CANCELLED') / requests AS cancel_share,
       count(DISTINCT order_id) FILTER (payment_method = 'Cash') / requests AS cash_share,
       count(DISTINCT order_id) FILTER (discount > 0) / requests AS discount_share
FROM raw_orders_all JOIN raw_mapping_all USING (order_id)
WHERE order_id != '' AND customer_phone_number != ''
GROUP BY customer_phone_number
