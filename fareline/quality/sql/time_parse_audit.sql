SELECT column_name, regexp_replace(written, '[0-9]', '9', 'g') AS shape, count(*) AS n_values,
       count(*) FILTER (parsed IS NULL) AS n_invalid, min(written) FILTER (parsed IS NULL) AS invalid_example
FROM (
    SELECT unnest(['create_time', 'order_time', 'completed_time']) AS column_name,
           unnest([create_time, order_time, completed_time]) AS written,
           unnest([created_at, ordered_at, completed_at]) AS parsed
    FROM ${typed_orders}
)
GROUP BY ALL
