WITH cells AS (
    SELECT 'raw_orders_all' AS source_table, *
    FROM (SELECT COLUMNS(*)::VARCHAR, 1 AS n FROM raw_orders_all UNION ALL BY NAME SELECT 0 AS n)
    UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(* EXCLUDE (n))))
    UNION ALL
    SELECT 'raw_mapping_all', *
    FROM (SELECT COLUMNS(*)::VARCHAR, 1 AS n FROM raw_mapping_all UNION ALL BY NAME SELECT 0 AS n)
    UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(* EXCLUDE (n))))
),
counted AS (
    SELECT source_table, column_name, content, sum(n) AS n,
           column_name IN ('total_fee_display', 'total_pay_display', 'discount', 'tip_amount') AS is_amount
    FROM cells
    GROUP BY ALL
)
SELECT source_table, column_name,
       sum(n)::BIGINT AS n_rows,
       sum(if(content IS NULL, n, 0))::BIGINT AS n_null,
       sum(if(content = if(is_amount, '0.000000000', ''), n, 0))::BIGINT AS n_default,
       count(content) AS n_distinct,
       max(if(content IS NULL, 0, n))::BIGINT AS top_count,
       max(length(content)) FILTER (NOT is_amount) AS max_length
FROM counted
GROUP BY ALL
