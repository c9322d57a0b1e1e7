WITH all_orders AS ${append_order_feed},
both_facts AS (
    SELECT *, false AS rebuilt FROM ${fact_orders}
    UNION ALL
    SELECT *, true FROM (WITH raw_orders_all AS (FROM all_orders) FROM ${fact_orders})
)
SELECT created_at::DATE AS order_date, count(*) AS fact_rows, count(DISTINCT order_id) AS requests,
       sum(gmv_raw) AS gmv, rebuilt
FROM both_facts
WHERE rebuilt = coalesce(created_at::DATE BETWEEN DATE '2026-03-02' AND DATE '2026-03-15', false)
GROUP BY ALL
