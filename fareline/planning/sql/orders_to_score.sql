-- The orders to which cancel_risk_model gives a risk.
SELECT order_id, bool_and(cancelled) AS cancelled
FROM ${typed_orders}
WHERE order_id != ''
GROUP BY order_id
HAVING count(DISTINCT (create_time, status)) = 1 AND min(status) IN ('COMPLETED', 'CANCELLED')
   AND min(order_date) >= DATE '2026-02-23'
