-- Cleans a relation `cells` that has one row per field, with its text in `field`.
WITH stripped AS (
    SELECT *,
           field IS NULL OR list_contains(${missing_tokens}, field) AS missing,
           regexp_replace(field, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS bare
    FROM cells
),
shortened AS (
    SELECT *, regexp_replace(bare, '\.0$', '') AS short, replace(bare, ',', '') AS digits FROM stripped
)
SELECT * EXCLUDE (bare, short, digits),
       CASE WHEN missing OR short IN ('nan', 'None', '<NA>') THEN ''
            ELSE regexp_replace(short, '[\t-\r\x{85}\p{Z}]+$', '') END AS as_text,
       CASE WHEN regexp_full_match(digits, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN try_cast(digits AS DECIMAL(38, 9)) END AS as_amount,
       digits = field AS untouched
FROM shortened
