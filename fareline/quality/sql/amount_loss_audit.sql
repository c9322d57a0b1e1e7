WITH cells AS (
    SELECT column_name, field
    FROM order_feed UNPIVOT INCLUDE NULLS (field FOR column_name IN (total_fee_display, total_pay_display))
    UNION ALL
    SELECT column_name, field FROM mapping_feed UNPIVOT INCLUDE NULLS (field FOR column_name IN (discount, tip_amount))
)
SELECT column_name,
       CASE WHEN missing THEN 'missing' WHEN as_amount IS NULL THEN 'lost' WHEN untouched THEN 'plain'
            ELSE 'repaired' END AS outcome,
       count(*) AS n_values,
       coalesce(sum(as_amount), 0) AS amount_total,
       count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share
FROM ${cleaned_cells}
GROUP BY 1, 2
