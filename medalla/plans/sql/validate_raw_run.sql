-- uses: core_checks, reconciliation
WITH target AS (
  SELECT run_id FROM load_runs WHERE status = 'success'
  ORDER BY finished_at DESC NULLS LAST, started_at DESC NULLS LAST, run_id DESC LIMIT 1),
c AS (SELECT * FROM core_checks WHERE run_id IN (SELECT run_id FROM target)),
rec AS (SELECT COUNT(*) FILTER (WHERE status = 'DIVERGENTE') AS div, COALESCE(SUM(manifest_rows), 0) AS man
        FROM reconciliation WHERE run_id IN (SELECT run_id FROM target)),
tot AS (SELECT COALESCE((SELECT SUM(linhas) FROM c), 0) AS raw),
checks AS (
  SELECT 'sem_id' AS check_name, (SELECT COALESCE(SUM(sem_id), 0) FROM c) AS count
  UNION ALL SELECT 'sem_ano', (SELECT COALESCE(SUM(sem_ano), 0) FROM c)
  UNION ALL SELECT 'sem_tipo', (SELECT COALESCE(SUM(sem_tipo), 0) FROM c)
  UNION ALL SELECT 'sem_arquivo', (SELECT COALESCE(SUM(sem_arquivo), 0) FROM c)
  UNION ALL SELECT 'sem_url', (SELECT COALESCE(SUM(sem_url), 0) FROM c)
  UNION ALL SELECT 'ano_invalido', (SELECT COALESCE(SUM(ano_invalido), 0) FROM c)
  UNION ALL SELECT 'ano_diverge_arquivo', (SELECT COALESCE(SUM(ano_diverge_arquivo), 0) FROM c)
  UNION ALL SELECT 'downloads_divergentes', (SELECT div FROM rec)
  UNION ALL SELECT 'total_divergente', CASE WHEN (SELECT man FROM rec) <> (SELECT raw FROM tot) THEN 1 ELSE 0 END)
SELECT check_name, CAST(count AS BIGINT) AS count FROM checks WHERE count > 0
