WITH compared AS (
    SELECT *, (status, sap_id, total_fee_display) IS DISTINCT FROM lag((status, sap_id, total_fee_display))
              OVER (PARTITION BY order_id ORDER BY exported_at, record_id) AS opens
    FROM ${cleaned_order_feed}
    WHERE order_id != ''
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY order_id ORDER BY exported_at, record_id) AS version_no
    FROM compared
)
SELECT order_id, version_no, status, sap_id, total_fee_display, min(exported_at) AS valid_from,
       lead(min(exported_at)) OVER (PARTITION BY order_id ORDER BY version_no) AS valid_to, count(*) AS n_records
FROM numbered
GROUP BY order_id, version_no, status, sap_id, total_fee_display
