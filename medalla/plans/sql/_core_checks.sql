-- uses: raw_lineage
core_checks AS (
  SELECT run_id, COUNT(*) AS linhas,
    COUNT(*) FILTER (WHERE COALESCE(source_record_id, '') = '') AS sem_id,
    COUNT(*) FILTER (WHERE COALESCE(ano_base, '') = '') AS sem_ano,
    COUNT(*) FILTER (WHERE COALESCE(tipo_microdados, '') = '') AS sem_tipo,
    COUNT(*) FILTER (WHERE COALESCE(source_file_name, '') = '') AS sem_arquivo,
    COUNT(*) FILTER (WHERE COALESCE(source_url, '') = '') AS sem_url,
    COUNT(*) FILTER (WHERE COALESCE(ano_base, '') <> '' AND NOT regexp_full_match(ano_base, '[0-9]{4}')) AS ano_invalido,
    COUNT(*) FILTER (WHERE NULLIF(regexp_extract(source_file_name, '([0-9]{4})', 1), '') IS NOT NULL
                       AND regexp_extract(source_file_name, '([0-9]{4})', 1) <> ano_base) AS ano_diverge_arquivo
  FROM raw_lineage GROUP BY run_id
)
