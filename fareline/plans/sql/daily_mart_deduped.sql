WITH one_per_order AS ${preferred_mapping}
SELECT * FROM (WITH raw_mapping_all AS (FROM one_per_order) FROM ${daily_mart})
