SELECT 'stg_orders' AS model, 'view' AS stored_as, count(*) AS row_count, 16::BIGINT AS column_count
FROM ${stg_orders}
UNION ALL SELECT 'stg_mapping', 'view', count(*), 9 FROM ${stg_mapping}
UNION ALL SELECT 'fact_orders', 'table', count(*), 22 FROM ${fact_orders}
UNION ALL SELECT 'daily_mart', 'table', count(*), 11 FROM ${daily_mart}
UNION ALL SELECT 'starter_first', 'table', 2, 1
UNION ALL SELECT 'starter_second', 'view', 1, 1
