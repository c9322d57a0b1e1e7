SELECT cancel_reason, count(DISTINCT order_id) AS requests, requests / sum(requests) OVER () AS share,
       rank() OVER (ORDER BY requests DESC) AS reason_rank
FROM ${fact_orders}
WHERE status = 'CANCELLED'
GROUP BY cancel_reason
