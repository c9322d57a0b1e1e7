WITH all_orders AS ${append_order_feed},
all_mapping AS (
    FROM raw_mapping_all UNION ALL SELECT * EXCLUDE (record_id, exported_at) FROM ${cleaned_mapping_feed}
)
SELECT * FROM (WITH raw_orders_all AS (FROM all_orders), raw_mapping_all AS (FROM all_mapping) FROM ${daily_mart})
