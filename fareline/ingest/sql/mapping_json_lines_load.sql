SELECT * EXCLUDE (exported_at) FROM ${cleaned_mapping_feed}
