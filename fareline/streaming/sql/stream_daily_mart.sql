WITH raw_orders_all AS ${cleaned_order_feed},
raw_mapping_all AS ${cleaned_mapping_feed}
SELECT * FROM ${daily_mart}
