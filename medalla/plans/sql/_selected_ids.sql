selected_ids AS (
  SELECT DISTINCT r.run_id, r.tipo_microdados, r.raw_record_id FROM enrol_src r
  WHERE r.instance_key IS NOT NULL AND EXISTS (
    SELECT 1 FROM selections s
    WHERE s.is_active AND s.instance_key = r.instance_key AND s.ano_base = r.ano_base
      AND s.tipo_microdados = r.tipo_microdados
      AND (s.configured_microdados_url IS NULL OR EXISTS (
        SELECT 1 FROM file_downloads d WHERE d.download_id = r.download_id AND d.microdados_url = s.configured_microdados_url)))
  UNION ALL
  SELECT DISTINCT r.run_id, r.tipo_microdados, r.raw_record_id FROM efficiency_src r
  WHERE r.instance_key IS NOT NULL AND EXISTS (
    SELECT 1 FROM selections s
    WHERE s.is_active AND s.instance_key = r.instance_key AND s.ano_base = r.ano_base
      AND s.tipo_microdados = r.tipo_microdados
      AND (s.configured_microdados_url IS NULL OR EXISTS (
        SELECT 1 FROM file_downloads d WHERE d.download_id = r.download_id AND d.microdados_url = s.configured_microdados_url)))
  UNION ALL
  SELECT DISTINCT r.run_id, r.tipo_microdados, r.raw_record_id FROM staff_src r
  WHERE r.instance_key IS NOT NULL AND EXISTS (
    SELECT 1 FROM selections s
    WHERE s.is_active AND s.instance_key = r.instance_key AND s.ano_base = r.ano_base
      AND s.tipo_microdados = r.tipo_microdados
      AND (s.configured_microdados_url IS NULL OR EXISTS (
        SELECT 1 FROM file_downloads d WHERE d.download_id = r.download_id AND d.microdados_url = s.configured_microdados_url)))
  UNION ALL
  SELECT DISTINCT r.run_id, r.tipo_microdados, r.raw_record_id FROM finance_src r
  WHERE r.instance_key IS NOT NULL AND EXISTS (
    SELECT 1 FROM selections s
    WHERE s.is_active AND s.instance_key = r.instance_key AND s.ano_base = r.ano_base
      AND s.tipo_microdados = r.tipo_microdados
      AND (s.configured_microdados_url IS NULL OR EXISTS (
        SELECT 1 FROM file_downloads d WHERE d.download_id = r.download_id AND d.microdados_url = s.configured_microdados_url)))
)
