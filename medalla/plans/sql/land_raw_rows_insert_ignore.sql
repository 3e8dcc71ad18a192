SELECT run_id, download_id, source_row_number, MIN(raw_record_id) AS kept_raw_record_id,
       arg_min(record_hash, raw_record_id) AS record_hash, arg_min(ingested_at, raw_record_id) AS ingested_at,
       COUNT(*) AS deliveries, COUNT(*) - 1 AS skipped
FROM enrol_src
GROUP BY run_id, download_id, source_row_number
