SELECT 'raw_file_row_enrol_src' AS check_name,
       concat_ws('|', COALESCE(run_id, ''), COALESCE(CAST(download_id AS VARCHAR), ''), COALESCE(CAST(source_row_number AS VARCHAR), '')) AS key_value,
       COUNT(*) AS occurrences
FROM enrol_src GROUP BY run_id, download_id, source_row_number HAVING COUNT(*) > 1
UNION ALL
SELECT 'raw_file_row_efficiency_src', concat_ws('|', COALESCE(run_id, ''), COALESCE(CAST(download_id AS VARCHAR), ''), COALESCE(CAST(source_row_number AS VARCHAR), '')), COUNT(*)
FROM efficiency_src GROUP BY run_id, download_id, source_row_number HAVING COUNT(*) > 1
UNION ALL
SELECT 'raw_file_row_staff_src', concat_ws('|', COALESCE(run_id, ''), COALESCE(CAST(download_id AS VARCHAR), ''), COALESCE(CAST(source_row_number AS VARCHAR), '')), COUNT(*)
FROM staff_src GROUP BY run_id, download_id, source_row_number HAVING COUNT(*) > 1
UNION ALL
SELECT 'raw_file_row_finance_src', concat_ws('|', COALESCE(run_id, ''), COALESCE(CAST(download_id AS VARCHAR), ''), COALESCE(CAST(source_row_number AS VARCHAR), '')), COUNT(*)
FROM finance_src GROUP BY run_id, download_id, source_row_number HAVING COUNT(*) > 1
UNION ALL
SELECT 'selection', concat_ws('|', COALESCE(instance_key, ''), COALESCE(ano_base, ''), COALESCE(tipo_microdados, '')), COUNT(*)
FROM selections GROUP BY instance_key, ano_base, tipo_microdados HAVING COUNT(*) > 1
UNION ALL
SELECT 'download_url', concat_ws('|', COALESCE(run_id, ''), COALESCE(microdados_url, '')), COUNT(*)
FROM file_downloads GROUP BY run_id, microdados_url HAVING COUNT(*) > 1
UNION ALL
SELECT 'run', COALESCE(run_id, ''), COUNT(*) FROM load_runs GROUP BY run_id HAVING COUNT(*) > 1
