-- The orders to which lost_fare_imputation gives an estimate.
SELECT order_id, if(total_fee_display = 0, 'lost', 'holdout') AS kind, total_fee_display AS recorded_fee
FROM (SELECT DISTINCT * FROM ${typed_orders})
QUALIFY count(*) OVER (PARTITION BY order_id) = 1 AND order_id != '' AND completed AND created_at IS NOT NULL
    AND (total_fee_display = 0 OR total_fee_display > 0 AND order_date >= DATE '2026-02-23')
