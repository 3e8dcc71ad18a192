WITH c AS (SELECT DISTINCT ano_base, tipo_microdados, microdados_url FROM file_downloads),
r AS (SELECT instance_key, ano_base, tipo_microdados, configured_microdados_url AS url FROM selections WHERE is_active),
m AS (
  SELECT DISTINCT r.instance_key, r.ano_base, r.tipo_microdados, c.microdados_url,
         CASE WHEN r.url IS NOT NULL THEN 'selected_downloads' ELSE 'catalog_filter' END AS selection_source,
         CASE WHEN c.microdados_url IS NOT NULL THEN 'selected' ELSE 'missing' END AS status
  FROM r LEFT JOIN c ON c.ano_base = r.ano_base AND c.tipo_microdados = r.tipo_microdados
                     AND (r.url IS NULL OR r.url = c.microdados_url))
SELECT *, CAST(row_number() OVER (PARTITION BY instance_key ORDER BY
         COALESCE(TRY_CAST(ano_base AS INTEGER), 0) DESC,
         CASE tipo_microdados WHEN 'Matrículas' THEN 1 WHEN 'Eficiência Acadêmica' THEN 2 WHEN 'Servidores' THEN 3
                              WHEN 'Financeiro' THEN 4 ELSE 5 END,
         microdados_url ASC NULLS LAST, ano_base, tipo_microdados, selection_source) AS INTEGER) AS selection_rank
FROM m
