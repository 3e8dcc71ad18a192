staged_staff AS (
  SELECT
    raw_record_id, run_id, instance_key,
    CASE WHEN regexp_full_match(ano_base, '[0-9]{1,4}') THEN CAST(ano_base AS INTEGER) END AS ano,
    NULLIF(instituicao, '') AS instituicao,
    NULLIF(regiao, '') AS regiao,
    CAST(NULL AS VARCHAR) AS uf,
    NULLIF(municipio, '') AS municipio,
    NULLIF(classe, '') AS classe,
    NULLIF(jornada_de_trabalho, '') AS jornada_trabalho,
    NULLIF(titulacao, '') AS titulacao,
    NULLIF(rsc, '') AS rsc,
    NULLIF(vinculo_carreira, '') AS vinculo_carreira,
    NULLIF(vinculo_contrato, '') AS vinculo_contrato,
    NULLIF(vinculo_professor, '') AS vinculo_professor,
    CASE WHEN regexp_full_match(replace(replace(NULLIF(trim(numero_de_registros), ''), '.', ''), ',', '.'), '-?[0-9]+(\.[0-9]+)?')
         THEN TRY_CAST(replace(replace(trim(numero_de_registros), '.', ''), ',', '.') AS DECIMAL(28,6)) END AS numero_registros
  FROM (
    SELECT r.*, row_number() OVER (PARTITION BY r.download_id, r.instance_key, r.record_hash ORDER BY r.raw_record_id DESC) AS rn
    FROM staff_src r
    WHERE r.instance_key IS NOT NULL AND EXISTS (
      SELECT 1 FROM selections s
      WHERE s.is_active AND s.instance_key = r.instance_key AND s.ano_base = r.ano_base
        AND s.tipo_microdados = r.tipo_microdados
        AND (s.configured_microdados_url IS NULL OR EXISTS (
          SELECT 1 FROM file_downloads d WHERE d.download_id = r.download_id AND d.microdados_url = s.configured_microdados_url)))
  ) x
  WHERE rn = 1
)
