raw_lineage AS (
  SELECT run_id, download_id, raw_record_id, source_record_id, source_row_number, source_file_name, source_url,
         ano_base, tipo_microdados, ingested_at FROM enrol_src
  UNION ALL
  SELECT run_id, download_id, raw_record_id, source_record_id, source_row_number, source_file_name, source_url,
         ano_base, tipo_microdados, ingested_at FROM efficiency_src
  UNION ALL
  SELECT run_id, download_id, raw_record_id, source_record_id, source_row_number, source_file_name, source_url,
         ano_base, tipo_microdados, ingested_at FROM staff_src
  UNION ALL
  SELECT run_id, download_id, raw_record_id, source_record_id, source_row_number, source_file_name, source_url,
         ano_base, tipo_microdados, ingested_at FROM finance_src
)
