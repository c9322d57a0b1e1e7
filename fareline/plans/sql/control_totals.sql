SELECT 'stg_orders' AS model, count(*) AS row_count, coalesce(sum(total_fee_display), 0) AS amount FROM ${stg_orders}
UNION ALL SELECT 'stg_mapping', count(*), coalesce(sum(discount_amount), 0) FROM ${stg_mapping}
UNION ALL SELECT 'fact_orders', count(*), coalesce(sum(gmv_raw), 0) FROM ${fact_orders}
UNION ALL SELECT 'daily_mart', count(*), coalesce(sum(total_gmv), 0) FROM ${daily_mart}
