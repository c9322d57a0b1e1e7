SELECT column_name, order_id, count(*) AS failing_rows
FROM (
    SELECT order_id, unnest(['created_at', 'ordered_at', 'customer_phone_number']) AS column_name,
           unnest([created_at IS NULL, ordered_at IS NULL, customer_phone_number IS NULL]) AS fails
    FROM ${fact_orders}
)
WHERE fails
GROUP BY ALL
