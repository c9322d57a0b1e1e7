WITH totals AS (
    SELECT scope, name, sum(total_fee_display) AS amount
    FROM raw_orders_all
    UNPIVOT INCLUDE NULLS (name FOR scope IN (order_id AS 'order', sap_id AS 'driver', pickup_city AS 'city'))
    GROUP BY ALL
),
scaled AS (
    SELECT *, len([limit_ FOR limit_ IN [1000, 1000000, 1000000000] IF amount >= limit_]) AS step,
           (1000 ** step)::HUGEINT AS unit,
           if(step = 0, amount::VARCHAR,
              (((floor(amount)::HUGEINT * 10 + unit // 2) // unit)::DECIMAL(38, 0) * 0.1)::VARCHAR) AS digits
    FROM totals
)
SELECT scope, name, amount, rtrim(rtrim(digits, '0'), '.') || ['', 'K', 'M', 'B'][step + 1] AS label FROM scaled
