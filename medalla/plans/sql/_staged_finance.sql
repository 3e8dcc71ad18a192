staged_finance AS (
  SELECT
    raw_record_id, run_id, instance_key,
    CASE WHEN regexp_full_match(ano_base, '[0-9]{1,4}') THEN CAST(ano_base AS INTEGER) END AS ano,
    NULLIF(nome_uo, '') AS nome_uo,
    NULLIF(uo, '') AS uo,
    NULLIF(cod_acao, '') AS cod_acao,
    NULLIF(nome_acao, '') AS nome_acao,
    NULLIF(grupo_despesa, '') AS grupo_despesa,
    CASE WHEN regexp_full_match(replace(replace(NULLIF(trim(liquidacoes_totais), ''), '.', ''), ',', '.'), '-?[0-9]+(\.[0-9]+)?')
         THEN TRY_CAST(replace(replace(trim(liquidacoes_totais), '.', ''), ',', '.') AS DECIMAL(28,6)) END AS liquidacoes_totais
  FROM (
    SELECT r.*, row_number() OVER (PARTITION BY r.download_id, r.instance_key, r.record_hash ORDER BY r.raw_record_id DESC) AS rn
    FROM finance_src r
    WHERE r.instance_key IS NOT NULL AND EXISTS (
      SELECT 1 FROM selections s
      WHERE s.is_active AND s.instance_key = r.instance_key AND s.ano_base = r.ano_base
        AND s.tipo_microdados = r.tipo_microdados
        AND (s.configured_microdados_url IS NULL OR EXISTS (
          SELECT 1 FROM file_downloads d WHERE d.download_id = r.download_id AND d.microdados_url = s.configured_microdados_url)))
  ) x
  WHERE rn = 1
)
