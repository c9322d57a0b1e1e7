WITH headers AS (
    SELECT * FROM ${csv_records} WHERE record_no = 0 AND folder IN ('raw_orders', 'raw_mapping')
),
present AS (
    SELECT file_path, regexp_replace(written, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS header,
           arg_min(written, place) AS written, min(place)::INTEGER AS file_position
    FROM (SELECT file_path, unnest(fields) AS written, generate_subscripts(fields, 1) AS place FROM headers)
    GROUP BY 1, 2
),
declared AS (
    SELECT file_path, unnest(expected) AS header, generate_subscripts(expected, 1)::INTEGER AS declared_position
    FROM (
        -- The headers that the booking system writes, in the column order of the raw tables.
        SELECT file_path, if(folder = 'raw_orders',
            ['Order ID', 'Sap Contract Type', 'Sap Profile Id', 'Status', 'Service Type', 'Service Name',
             'Create Time', 'Order Time', 'Completed Time', 'Pickup City', 'Pick Up Address', 'Drop Off Address',
             'Payment Method', 'Total Fee Display', 'Total Pay Display', 'Store Name'],
            ['Order ID', 'Platform', 'Customer Phone Number', 'Discount', 'Tip Amount', 'Cancel Reason',
             'Cancel Key', 'Cancel By']) AS expected
        FROM headers
    )
)
SELECT file_path, header,
       CASE WHEN file_position IS NULL THEN 'missing' WHEN declared_position IS NULL THEN 'extra'
            WHEN written != header THEN 'padded' ELSE 'ok' END AS finding,
       file_position, declared_position
FROM present FULL JOIN declared USING (file_path, header)
