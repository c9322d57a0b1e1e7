SELECT 'raw_orders_all' AS source_table, order_id, count(*) AS n_records, count(DISTINCT whole_row) AS n_variants
FROM raw_orders_all AS whole_row GROUP BY order_id HAVING count(*) > 1
UNION ALL
SELECT 'raw_mapping_all', order_id, count(*), count(DISTINCT whole_row)
FROM raw_mapping_all AS whole_row GROUP BY order_id HAVING count(*) > 1
