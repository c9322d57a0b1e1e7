-- The raw orders with the derived columns that most statements need.
WITH parsed AS (
    SELECT *,
           [if(regexp_full_match(text, '[0-9]{4}(-[0-9]{1,2}){2} ([01]?[0-9]|2[0-3])(:[0-5]?[0-9]){2}')
               AND text NOT LIKE '0000%', try_strptime(text, '%Y-%m-%d %H:%M:%S'), NULL)
            FOR text IN [create_time, order_time, completed_time]] AS times
    FROM raw_orders_all
)
SELECT * EXCLUDE (times),
       times[1] AS created_at, times[2] AS ordered_at, times[3] AS completed_at,
       times[1]::DATE AS order_date,
       date_trunc('week', times[1])::DATE AS week_start,
       hour(times[1])::INTEGER AS hour_of_day,
       status = 'COMPLETED' AS completed,
       status = 'CANCELLED' AS cancelled,
       coalesce(contains(lower(pickup_city), 'đà nẵng') OR contains(lower(pickup_city), 'quảng nam'), false)
           AS in_region,
       if(in_region, 'Thành Phố Đà Nẵng', pickup_city) AS province
FROM parsed
