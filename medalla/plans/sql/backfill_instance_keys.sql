WITH landed AS (
  SELECT 'enrol_src' AS raw_table, raw_record_id, run_id, download_id, instance_key, record_hash, ano_base, tipo_microdados FROM enrol_src
  UNION ALL
  SELECT 'efficiency_src' AS raw_table, raw_record_id, run_id, download_id, instance_key, record_hash, ano_base, tipo_microdados FROM efficiency_src
  UNION ALL
  SELECT 'staff_src' AS raw_table, raw_record_id, run_id, download_id, instance_key, record_hash, ano_base, tipo_microdados FROM staff_src
  UNION ALL
  SELECT 'finance_src' AS raw_table, raw_record_id, run_id, download_id, instance_key, record_hash, ano_base, tipo_microdados FROM finance_src),
keyed AS (
  SELECT DISTINCT r.* EXCLUDE (instance_key), r.instance_key AS previous_key, d.microdados_url,
         COALESCE(d.instance_key, l.instance_key) AS right_key, COALESCE(d.instance_key, l.instance_key, r.instance_key) AS instance_key
  FROM landed r LEFT JOIN file_downloads d ON d.download_id = r.download_id LEFT JOIN load_runs l ON l.run_id = r.run_id),
latest AS (
  SELECT raw_table, max(raw_record_id) AS raw_record_id
  FROM keyed k
  WHERE EXISTS (
    SELECT 1 FROM selections s
    WHERE s.is_active AND s.instance_key = k.instance_key AND s.ano_base = k.ano_base AND s.tipo_microdados = k.tipo_microdados
      AND (s.configured_microdados_url IS NULL OR s.configured_microdados_url = k.microdados_url))
  GROUP BY raw_table, download_id, instance_key, record_hash)
SELECT k.raw_table, k.raw_record_id, k.previous_key, k.instance_key, l.raw_record_id IS NOT NULL AS staged
FROM keyed k LEFT JOIN latest l ON l.raw_table = k.raw_table AND l.raw_record_id = k.raw_record_id
WHERE k.right_key IS NOT NULL AND k.right_key IS DISTINCT FROM k.previous_key
