WITH ended AS (FROM ${typed_orders} WHERE completed OR cancelled),
doubts AS (
    SELECT order_id, order_id = '' OR bool_or(cancelled)
           OR count(DISTINCT (sap_id, total_fee_display, total_pay_display, payment_method = 'Cash')) > 1 AS disputed
    FROM ended GROUP BY order_id
),
trips AS (
    SELECT DISTINCT ON (order_id) *
    FROM ended JOIN doubts USING (order_id)
    WHERE completed AND sap_id != ''
    ORDER BY order_id, created_at DESC, sap_id DESC, total_fee_display DESC
),
tips AS (SELECT order_id, max(tip_amount) AS tip FROM raw_mapping_all WHERE tip_amount > 0 GROUP BY ALL)
SELECT week_start, sap_id, count(*) FILTER (NOT disputed) AS trips,
       coalesce(sum(total_fee_display) FILTER (NOT disputed), 0) AS fares,
       coalesce(sum(tip) FILTER (NOT disputed), 0) AS tips,
       coalesce(sum(total_pay_display) FILTER (NOT disputed AND payment_method = 'Cash'), 0) AS cash_taken,
       fares - cash_taken AS owed_to_driver,
       count(*) FILTER (disputed) AS disputed_trips
FROM trips LEFT JOIN tips USING (order_id)
GROUP BY week_start, sap_id
