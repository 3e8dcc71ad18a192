WITH c AS (SELECT DISTINCT ano_base, tipo_microdados, microdados_url FROM file_downloads),
r AS (SELECT instance_key, ano_base, tipo_microdados, configured_microdados_url AS url FROM selections WHERE is_active)
SELECT c.ano_base, c.tipo_microdados, c.microdados_url,
       sha256(concat_ws('|', c.ano_base, c.tipo_microdados, c.microdados_url)) AS catalog_hash,
       COUNT(DISTINCT r.instance_key) > 0 AS is_selected, COUNT(DISTINCT r.instance_key) AS selecting_instances
FROM c LEFT JOIN r ON r.ano_base = c.ano_base AND r.tipo_microdados = c.tipo_microdados
                   AND (r.url IS NULL OR r.url = c.microdados_url)
GROUP BY 1, 2, 3
