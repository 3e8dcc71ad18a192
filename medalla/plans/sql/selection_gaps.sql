SELECT s.instance_key, s.ano_base, s.tipo_microdados, MIN(s.configured_microdados_url) AS configured_microdados_url
FROM selections s
WHERE s.is_active
  AND s.instance_key IN (SELECT instance_key FROM instances WHERE deleted_at IS NULL)
  AND NOT EXISTS (
    SELECT 1 FROM file_downloads d
    WHERE d.status = 'success' AND d.instance_key = s.instance_key AND d.ano_base = s.ano_base
      AND d.tipo_microdados = s.tipo_microdados
      AND (s.configured_microdados_url IS NULL OR d.microdados_url = s.configured_microdados_url))
GROUP BY 1, 2, 3
