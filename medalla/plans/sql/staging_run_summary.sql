-- uses: staged_enrolment, staged_efficiency, staged_staff, staged_finance, core_checks, reconciliation
WITH raw AS (
  SELECT run_id, 'e' AS d FROM enrol_src UNION ALL SELECT run_id, 'f' FROM efficiency_src
  UNION ALL SELECT run_id, 's' FROM staff_src UNION ALL SELECT run_id, 'n' FROM finance_src),
stg AS (
  SELECT run_id, 'e' AS d FROM staged_enrolment UNION ALL SELECT run_id, 'f' FROM staged_efficiency
  UNION ALL SELECT run_id, 's' FROM staged_staff UNION ALL SELECT run_id, 'n' FROM staged_finance),
rc AS (SELECT run_id, COUNT(*) FILTER (WHERE d = 'e') AS e, COUNT(*) FILTER (WHERE d = 'f') AS f,
              COUNT(*) FILTER (WHERE d = 's') AS s, COUNT(*) FILTER (WHERE d = 'n') AS n FROM raw GROUP BY 1),
sc AS (SELECT run_id, COUNT(*) FILTER (WHERE d = 'e') AS e, COUNT(*) FILTER (WHERE d = 'f') AS f,
              COUNT(*) FILTER (WHERE d = 's') AS s, COUNT(*) FILTER (WHERE d = 'n') AS n FROM stg GROUP BY 1),
rec AS (SELECT run_id, COUNT(*) FILTER (WHERE status = 'DIVERGENTE') AS div, COALESCE(SUM(manifest_rows), 0) AS man
        FROM reconciliation GROUP BY 1),
bad AS (
  SELECT l.run_id,
         COALESCE(c.sem_id + c.sem_ano + c.sem_tipo + c.sem_arquivo + c.sem_url + c.ano_invalido
                  + c.ano_diverge_arquivo, 0) + COALESCE(rec.div, 0)
         + CASE WHEN COALESCE(rec.man, 0) <> COALESCE(c.linhas, 0) THEN 1 ELSE 0 END > 0 AS failed
  FROM load_runs l LEFT JOIN core_checks c ON c.run_id = l.run_id LEFT JOIN rec ON rec.run_id = l.run_id)
SELECT l.run_id,
       COALESCE(rc.e, 0) + COALESCE(rc.f, 0) + COALESCE(rc.s, 0) + COALESCE(rc.n, 0) AS raw_record_count,
       COALESCE(sc.e, 0) + COALESCE(sc.f, 0) + COALESCE(sc.s, 0) + COALESCE(sc.n, 0) AS deduplicated_record_count,
       CASE WHEN b.failed THEN 'failed' ELSE 'passed' END AS quality_status,
       '{"Matrículas":{"raw":' || COALESCE(rc.e, 0) || ',"staged":' || COALESCE(sc.e, 0)
       || '},"Eficiência Acadêmica":{"raw":' || COALESCE(rc.f, 0) || ',"staged":' || COALESCE(sc.f, 0)
       || '},"Servidores":{"raw":' || COALESCE(rc.s, 0) || ',"staged":' || COALESCE(sc.s, 0)
       || '},"Financeiro":{"raw":' || COALESCE(rc.n, 0) || ',"staged":' || COALESCE(sc.n, 0) || '}}' AS checks_json
FROM load_runs l LEFT JOIN rc ON rc.run_id = l.run_id LEFT JOIN sc ON sc.run_id = l.run_id
LEFT JOIN bad b ON b.run_id = l.run_id
