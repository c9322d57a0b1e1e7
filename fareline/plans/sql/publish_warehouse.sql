WITH more_orders AS MATERIALIZED ${append_order_feed},
more_mapping AS MATERIALIZED (
    FROM raw_mapping_all UNION ALL BY NAME SELECT * EXCLUDE (record_id, exported_at) FROM ${cleaned_mapping_feed}
),
earlier AS MATERIALIZED ${control_totals},
later AS MATERIALIZED (
    WITH raw_orders_all AS (FROM more_orders), raw_mapping_all AS (FROM more_mapping) FROM ${control_totals}
)
SELECT 'published' AS phase, * FROM earlier
UNION ALL SELECT 'loaded', * FROM later WHERE model LIKE 'stg%'
UNION ALL SELECT 'loaded', * FROM earlier WHERE model NOT LIKE 'stg%'
UNION ALL SELECT 'rebuilt', * FROM later
