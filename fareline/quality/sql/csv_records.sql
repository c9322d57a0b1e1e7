-- The records of all CSV files, without empty lines, and with their field values as a list.
WITH lines AS (
    SELECT *, regexp_replace(record_text, if(record_no = 0, '^\x{FEFF}|\r$', '\r$'), '', 'g') AS line
    FROM csv_exports
    WHERE file_path LIKE '%.csv'
)
SELECT file_path, record_no, record_text,
       regexp_extract(file_path, '^([^/]+)/[^/]+$', 1) AS folder,
       [if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS fields
FROM lines
WHERE line != ''
