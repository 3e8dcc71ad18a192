WITH c AS (SELECT DISTINCT ano_base, tipo_microdados, microdados_url FROM file_downloads),
r AS (SELECT instance_key, ano_base, tipo_microdados, configured_microdados_url AS url FROM selections WHERE is_active)
SELECT DISTINCT instance_key, ano_base, tipo_microdados, 'year_not_in_catalog' AS problem
FROM r WHERE ano_base NOT IN (SELECT ano_base FROM c WHERE ano_base IS NOT NULL)
UNION
SELECT DISTINCT instance_key, ano_base, tipo_microdados, 'no_link_for_pair'
FROM r WHERE ano_base IN (SELECT ano_base FROM c)
  AND NOT EXISTS (SELECT 1 FROM c WHERE c.ano_base = r.ano_base AND c.tipo_microdados = r.tipo_microdados
                                    AND (r.url IS NULL OR r.url = c.microdados_url))
