-- uses: staged_enrolment, staged_efficiency, staged_staff, staged_finance
WITH files AS (
  SELECT DISTINCT raw_record_id, download_id, ano_base, 'e' AS kind FROM enrol_src
  UNION ALL SELECT DISTINCT raw_record_id, download_id, ano_base, 'f' FROM efficiency_src
  UNION ALL SELECT DISTINCT raw_record_id, download_id, ano_base, 's' FROM staff_src
  UNION ALL SELECT DISTINCT raw_record_id, download_id, ano_base, 'p' FROM finance_src),
staged AS (
  SELECT 'e' AS kind, raw_record_id, instituicao AS name, vagas_ofertadas AS a, total_inscritos AS b, NULL AS category FROM staged_enrolment
  UNION ALL SELECT 'f', raw_record_id, instituicao, NULL, NULL, categoria_situacao FROM staged_efficiency
  UNION ALL SELECT 's', raw_record_id, instituicao, numero_registros, NULL, NULL FROM staged_staff
  UNION ALL SELECT 'p', raw_record_id, nome_uo, liquidacoes_totais, NULL, NULL FROM staged_finance),
placed AS (
  SELECT s.*, f.download_id, f.ano_base, NULLIF(lower(strip_accents(trim(s.name))), '') AS instituicao
  FROM staged s JOIN files f USING (kind, raw_record_id)),
newest AS (
  SELECT kind, p.ano_base, arg_max(download_id, (d.started_at, download_id)) AS download_id
  FROM (SELECT DISTINCT kind, ano_base, download_id FROM placed) p JOIN file_downloads d USING (download_id)
  WHERE d.status = 'success' GROUP BY kind, p.ano_base),
t AS (
  SELECT ano_base, instituicao,
         NULLIF(COUNT(*) FILTER (WHERE kind = 'e'), 0) AS matriculas,
         CAST(SUM(a) FILTER (WHERE kind = 'e') AS DECIMAL(28,6)) AS vagas,
         CAST(SUM(b) FILTER (WHERE kind = 'e') AS DECIMAL(28,6)) AS inscritos,
         NULLIF(COUNT(*) FILTER (WHERE kind = 'f'), 0) AS registros_eficiencia,
         CASE WHEN COUNT(*) FILTER (WHERE kind = 'f') > 0 THEN COUNT(*) FILTER (WHERE category = 'Concluintes') END AS concluintes,
         CASE WHEN COUNT(*) FILTER (WHERE kind = 'f') > 0 THEN COUNT(*) FILTER (WHERE category = 'Evadidos') END AS evadidos,
         CAST(SUM(a) FILTER (WHERE kind = 's') AS DECIMAL(28,6)) AS servidores,
         CAST(SUM(a) FILTER (WHERE kind = 'p') AS DECIMAL(28,6)) AS liquidacoes
  FROM placed JOIN newest USING (kind, ano_base, download_id) GROUP BY ano_base, instituicao),
w AS (
  SELECT *, CAST(vagas * 1000000 AS HUGEINT) AS v, CAST(inscritos * 1000000 AS HUGEINT) AS i, CAST(servidores * 1000000 AS HUGEINT) AS s,
         CAST(liquidacoes * 1000000 AS HUGEINT) AS l FROM t)
SELECT ano_base, instituicao, matriculas, vagas, inscritos, registros_eficiencia, concluintes, evadidos, servidores, liquidacoes,
       CAST(sign(100 * concluintes) * sign(registros_eficiencia) * ((200 * abs(100 * concluintes) + abs(registros_eficiencia)) // (2 * NULLIF(abs(registros_eficiencia), 0))) / 100 AS DECIMAL(28,2)) AS taxa_conclusao,
       CAST(sign(100 * evadidos) * sign(registros_eficiencia) * ((200 * abs(100 * evadidos) + abs(registros_eficiencia)) // (2 * NULLIF(abs(registros_eficiencia), 0))) / 100 AS DECIMAL(28,2)) AS taxa_evasao,
       CAST(sign(i) * sign(v) * ((200 * abs(i) + abs(v)) // (2 * NULLIF(abs(v), 0))) / 100 AS DECIMAL(28,2)) AS inscritos_por_vaga,
       CAST(sign(1000000 * matriculas) * sign(s) * ((200 * abs(1000000 * matriculas) + abs(s)) // (2 * NULLIF(abs(s), 0))) / 100 AS DECIMAL(28,2)) AS matriculas_por_servidor,
       CAST(sign(l) * sign(1000000 * matriculas) * ((200 * abs(l) + abs(1000000 * matriculas)) // (2 * NULLIF(abs(1000000 * matriculas), 0))) / 100 AS DECIMAL(28,2)) AS liquidacoes_por_matricula
FROM w
