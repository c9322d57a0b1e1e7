WITH cells AS (
    SELECT {'record_id': record_id, 'exported_at': exported_at} AS record, name, field
    FROM mapping_feed UNPIVOT INCLUDE NULLS (field FOR name IN (COLUMNS(* EXCLUDE (record_id, exported_at))))
)
SELECT record.*, * EXCLUDE (record) FROM ${mapping_rows}
