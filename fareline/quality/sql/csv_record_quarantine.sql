SELECT file_path, record_no,
       first(len(fields)) OVER (PARTITION BY file_path ORDER BY record_no)::INTEGER AS expected_fields,
       len(fields)::INTEGER AS found_fields,
       if(found_fields < expected_fields, 'short', 'surplus') AS problem,
       record_text
FROM ${csv_records}
QUALIFY found_fields != expected_fields
