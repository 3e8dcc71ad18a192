-- uses: staged_efficiency
WITH placed AS (
  SELECT e.*, f.download_id, f.ano_base
  FROM staged_efficiency e JOIN (SELECT DISTINCT raw_record_id, download_id, ano_base FROM efficiency_src) f USING (raw_record_id)),
newest AS (
  SELECT p.ano_base, arg_max(download_id, (d.started_at, download_id)) AS download_id
  FROM (SELECT DISTINCT ano_base, download_id FROM placed) p JOIN file_downloads d USING (download_id)
  WHERE d.status = 'success' GROUP BY p.ano_base),
known(dimensao, canonical, k) AS (
  SELECT dimensao, v, strip_accents(lower(v)) FROM (VALUES
    ('sexo', 'F'), ('sexo', 'M'), ('sexo', 'S'), ('sexo', 'I'), ('cor_raca', 'Amarela'), ('cor_raca', 'Branca'), ('cor_raca', 'Indígena'),
    ('cor_raca', 'Parda'), ('cor_raca', 'Preta'), ('cor_raca', 'Não declarada'), ('cor_raca', 'S/I')) t(dimensao, v)
  UNION ALL SELECT 'sexo', c, k FROM (VALUES ('F', 'feminino'), ('F', 'mulher'), ('M', 'masculino'), ('M', 'homem')) s(c, k)),
local_rows AS (
  SELECT ano_base, 'instituicao' AS nivel, NULLIF(lower(strip_accents(trim(instituicao))), '') AS local, * EXCLUDE (ano_base)
  FROM placed JOIN newest USING (ano_base, download_id)
  UNION ALL SELECT ano_base, 'uf', uf, * EXCLUDE (ano_base) FROM placed JOIN newest USING (ano_base, download_id)),
cells AS (
  SELECT ano_base, nivel, local, 'sexo' AS dimensao, sexo AS raw, categoria_situacao AS c FROM local_rows
  UNION ALL SELECT ano_base, nivel, local, 'cor_raca', cor_raca, categoria_situacao FROM local_rows
  UNION ALL SELECT ano_base, nivel, local, 'renda_familiar', renda_familiar, categoria_situacao FROM local_rows
  UNION ALL SELECT ano_base, nivel, local, 'faixa_etaria', faixa_etaria, categoria_situacao FROM local_rows),
valued AS (
  SELECT cells.*, CASE WHEN cells.dimensao IN ('sexo', 'cor_raca') THEN k.canonical ELSE NULLIF(trim(raw), '') END AS valor
  FROM cells LEFT JOIN known k ON k.dimensao = cells.dimensao AND k.k = strip_accents(lower(trim(raw)))),
rates AS (
  SELECT ano_base, nivel, local, dimensao, valor, COUNT(*) AS n,
         (20000 * COUNT(*) FILTER (WHERE c = 'Concluintes') + COUNT(*)) // (2 * COUNT(*)) AS done,
         (20000 * COUNT(*) FILTER (WHERE c = 'Evadidos') + COUNT(*)) // (2 * COUNT(*)) AS dropped
  FROM valued GROUP BY ALL),
every AS (
  SELECT ano_base, nivel, local, (20000 * COUNT(*) FILTER (WHERE categoria_situacao = 'Concluintes') + COUNT(*)) // (2 * COUNT(*)) AS all_done,
         (20000 * COUNT(*) FILTER (WHERE categoria_situacao = 'Evadidos') + COUNT(*)) // (2 * COUNT(*)) AS all_dropped
  FROM local_rows GROUP BY ALL)
SELECT r.ano_base, r.nivel, r.local, dimensao, valor, n AS registros,
       CAST(done / 100 AS DECIMAL(28,2)) AS taxa_conclusao, CAST(dropped / 100 AS DECIMAL(28,2)) AS taxa_evasao,
       CAST((done - all_done) / 100 AS DECIMAL(28,2)) AS diferenca_conclusao, CAST((dropped - all_dropped) / 100 AS DECIMAL(28,2)) AS diferenca_evasao
FROM rates r JOIN every e ON e.ano_base = r.ano_base AND e.nivel = r.nivel AND e.local IS NOT DISTINCT FROM r.local
