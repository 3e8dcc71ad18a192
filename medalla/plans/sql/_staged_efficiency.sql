staged_efficiency AS (
  SELECT
    raw_record_id, run_id, instance_key,
    CASE WHEN regexp_full_match(ano, '[0-9]{1,4}') THEN CAST(ano AS INTEGER) END AS ano,
    NULLIF(instituicao, '') AS instituicao,
    NULLIF(regiao, '') AS regiao,
    NULLIF(uf, '') AS uf,
    NULLIF(municipio, '') AS municipio,
    NULLIF(sexo, '') AS sexo,
    NULLIF(cor_raca, '') AS cor_raca,
    NULLIF(renda_familiar, '') AS renda_familiar,
    NULLIF(faixa_etaria, '') AS faixa_etaria,
    NULLIF(categoria_da_situacao, '') AS categoria_situacao,
    NULLIF(situacao_de_matricula, '') AS situacao_matricula,
    NULLIF(matricula_atendida, '') AS matricula_atendida
  FROM (
    SELECT r.*, row_number() OVER (PARTITION BY r.download_id, r.instance_key, r.record_hash ORDER BY r.raw_record_id DESC) AS rn
    FROM efficiency_src r
    WHERE r.instance_key IS NOT NULL AND EXISTS (
      SELECT 1 FROM selections s
      WHERE s.is_active AND s.instance_key = r.instance_key AND s.ano_base = r.ano_base
        AND s.tipo_microdados = r.tipo_microdados
        AND (s.configured_microdados_url IS NULL OR EXISTS (
          SELECT 1 FROM file_downloads d WHERE d.download_id = r.download_id AND d.microdados_url = s.configured_microdados_url)))
  ) x
  WHERE rn = 1
)
