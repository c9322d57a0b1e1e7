WITH records AS (
    SELECT record_id,
           [if(list_contains(tokens, field), NULL, field) FOR field IN
               [order_id, platform, customer_phone_number, discount, tip_amount, cancel_reason, cancel_key, cancel_by]
           ] AS fields
    FROM (SELECT *, ${missing_tokens} AS tokens FROM mapping_feed)
)
SELECT min(record_id) AS first_record_id, fields[1] AS order_id, fields[2] AS platform,
       fields[3] AS customer_phone_number, fields[4] AS discount, fields[5] AS tip_amount,
       fields[6] AS cancel_reason, fields[7] AS cancel_key, fields[8] AS cancel_by, count(*) AS copies
FROM records
GROUP BY ALL
