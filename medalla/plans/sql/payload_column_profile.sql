WITH target AS (
  SELECT run_id FROM load_runs WHERE status = 'success' AND run_id IN (SELECT run_id FROM enrol_src)
  ORDER BY finished_at DESC NULLS LAST, started_at DESC NULLS LAST, run_id DESC LIMIT 1),
r AS (SELECT * FROM enrol_src WHERE run_id IN (SELECT run_id FROM target)),
cells AS (
  SELECT unnest(['ano', 'instituicao', 'regiao', 'uf', 'municipio', 'codigo_da_matricula', 'codigo_do_municipio_com_dv', 'unidade_de_ensino', 'sexo', 'cor_raca', 'renda_familiar', 'faixa_etaria', 'idade', 'situacao_de_matricula', 'modalidade_de_ensino', 'tipo_de_curso', 'tipo_de_oferta', 'turno', 'eixo_tecnologico', 'subeixo_tecnologico', 'nome_de_curso', 'total_de_inscritos', 'vagas_ofertadas', 'carga_horaria', 'data_de_inicio_do_ciclo', 'fonte_de_financiamento']) AS column_name,
         NULLIF(trim(unnest([ano, instituicao, regiao, uf, municipio, codigo_da_matricula, codigo_do_municipio_com_dv, unidade_de_ensino, sexo, cor_raca, renda_familiar, faixa_etaria, idade, situacao_de_matricula, modalidade_de_ensino, tipo_de_curso, tipo_de_oferta, turno, eixo_tecnologico, subeixo_tecnologico, nome_de_curso, total_de_inscritos, vagas_ofertadas, carga_horaria, data_de_inicio_do_ciclo, fonte_de_financiamento])), '') AS value
  FROM r),
ranked AS (
  SELECT column_name, value,
         CASE WHEN value IS NOT NULL THEN dense_rank() OVER (PARTITION BY column_name, value IS NULL ORDER BY value) END AS rk
  FROM cells)
SELECT column_name, COUNT(value) AS populated_rows, COUNT(DISTINCT value) AS distinct_values,
       COALESCE(list(value ORDER BY value) FILTER (WHERE rk <= 5), []::VARCHAR[]) AS example_values
FROM ranked GROUP BY column_name
