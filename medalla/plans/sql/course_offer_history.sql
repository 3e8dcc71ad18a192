-- uses: staged_enrolment
WITH placed AS (
  SELECT e.*, f.download_id, f.ano_base
  FROM staged_enrolment e JOIN (SELECT DISTINCT raw_record_id, download_id, ano_base FROM enrol_src) f USING (raw_record_id)),
newest AS (
  SELECT p.ano_base, arg_max(download_id, (d.started_at, download_id)) AS download_id
  FROM (SELECT DISTINCT ano_base, download_id FROM placed) p JOIN file_downloads d USING (download_id)
  WHERE d.status = 'success' GROUP BY p.ano_base),
rows_ AS (
  SELECT ano_base, NULLIF(lower(strip_accents(trim(instituicao))), '') AS instituicao, NULLIF(lower(strip_accents(trim(municipio))), '') AS municipio,
         NULLIF(lower(strip_accents(trim(nome_curso))), '') AS nome_curso
  FROM placed JOIN newest USING (ano_base, download_id)),
years AS (SELECT ano_base, row_number() OVER (ORDER BY ano_base) AS place FROM (SELECT DISTINCT ano_base FROM rows_)),
counted AS (
  SELECT instituicao, municipio, nome_curso, ano_base, place, COUNT(*) AS n
  FROM rows_ JOIN years USING (ano_base) WHERE nome_curso IS NOT NULL GROUP BY ALL),
offers AS (
  SELECT *, place - row_number() OVER (PARTITION BY instituicao, municipio, nome_curso ORDER BY place) AS island FROM counted),
periods AS (
  SELECT instituicao, municipio, nome_curso, island, min(ano_base) AS primeiro_ano, max(ano_base) AS ultimo_ano,
         arg_min(n, place) AS matriculas_inicio, arg_max(n, place) AS matriculas_fim, max(place) AS final
  FROM offers GROUP BY ALL)
SELECT instituicao, municipio, nome_curso,
       row_number() OVER (PARTITION BY instituicao, municipio, nome_curso ORDER BY island) AS periodo,
       primeiro_ano, ultimo_ano, matriculas_inicio, matriculas_fim, y.ano_base AS encerrado_em
FROM periods LEFT JOIN years y ON y.place = final + 1
