WITH raw_orders_all AS ${cleaned_order_feed},
judged AS (
    SELECT record_id, order_id,
           order_id = '' AS blank_order_id,
           created_at IS NULL AS bad_create_time,
           completed AND (completed_at IS NULL OR completed_at < ordered_at) AS bad_completion,
           total_fee_display < 0 OR total_pay_display < 0 AS negative_amount,
           total_pay_display > total_fee_display AS pay_above_fee
    FROM ${typed_orders}
)
SELECT record_id, rule, order_id
FROM judged UNPIVOT (broken FOR rule IN (COLUMNS(* EXCLUDE (record_id, order_id))))
WHERE broken
