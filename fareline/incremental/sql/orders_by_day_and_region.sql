WITH enlarged AS ${append_order_feed}
FROM (
    WITH raw_orders_all AS (FROM enlarged)
    SELECT created_at::DATE AS order_date,
           coalesce(regexp_matches(lower(pickup_city), 'đà nẵng|quảng nam'), false) AS in_region,
           count(*) AS row_count, count(DISTINCT order_id) AS requests, sum(total_fee_display) AS gmv
    FROM ${typed_orders}
    GROUP BY 1, 2
)
