WITH tested AS (
    SELECT 'starter_first' AS model, 'id' AS column_name, unnest(['1', NULL]) AS content
    UNION ALL SELECT 'starter_second', 'id', '1'
    UNION ALL SELECT 'stg_orders', unnest(['order_id', 'created_at']), unnest([order_id, created_at::VARCHAR])
              FROM ${stg_orders}
    UNION ALL SELECT 'stg_mapping', 'order_id', order_id FROM ${stg_mapping}
    UNION ALL SELECT 'fact_orders', unnest(['order_id', 'platform']), unnest([order_id, platform])
              FROM ${fact_orders}
    UNION ALL SELECT 'daily_mart', 'order_date', order_date::VARCHAR FROM ${daily_mart}
),
violations AS (
    SELECT model, column_name, 'not_null' AS test FROM tested WHERE content IS NULL
    UNION ALL
    SELECT model, column_name, 'unique' FROM tested GROUP BY model, column_name, content HAVING count(content) > 1
),
declared AS (
    SELECT model, column_name, unnest(if(column_name LIKE '%id', ['unique', 'not_null'], ['not_null'])) AS test
    FROM (VALUES ('starter_first', 'id'), ('starter_second', 'id'), ('stg_orders', 'order_id'),
                 ('stg_orders', 'created_at'), ('stg_mapping', 'order_id'), ('fact_orders', 'order_id'),
                 ('fact_orders', 'platform'), ('daily_mart', 'order_date')) AS pairs (model, column_name)
)
SELECT model, column_name, test, count(violations.test) AS failures, failures = 0 AS passed
FROM declared LEFT JOIN violations USING (model, column_name, test)
GROUP BY model, column_name, test
