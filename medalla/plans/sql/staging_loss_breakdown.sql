-- uses: selected_ids, staged_enrolment, staged_efficiency, staged_staff, staged_finance
WITH landed AS (
  SELECT run_id, tipo_microdados, COUNT(*) AS raw_rows, COUNT(DISTINCT raw_record_id) AS distinct_rows FROM enrol_src GROUP BY 1, 2
  UNION ALL SELECT run_id, tipo_microdados, COUNT(*), COUNT(DISTINCT raw_record_id) FROM efficiency_src GROUP BY 1, 2
  UNION ALL SELECT run_id, tipo_microdados, COUNT(*), COUNT(DISTINCT raw_record_id) FROM staff_src GROUP BY 1, 2
  UNION ALL SELECT run_id, tipo_microdados, COUNT(*), COUNT(DISTINCT raw_record_id) FROM finance_src GROUP BY 1, 2),
sel AS (SELECT run_id, tipo_microdados, COUNT(*) AS n FROM selected_ids GROUP BY 1, 2),
stg AS (
  SELECT run_id, 'Matrículas' AS tipo_microdados, COUNT(*) AS n FROM staged_enrolment GROUP BY 1
  UNION ALL SELECT run_id, 'Eficiência Acadêmica', COUNT(*) FROM staged_efficiency GROUP BY 1
  UNION ALL SELECT run_id, 'Servidores', COUNT(*) FROM staged_staff GROUP BY 1
  UNION ALL SELECT run_id, 'Financeiro', COUNT(*) FROM staged_finance GROUP BY 1)
SELECT l.run_id, l.tipo_microdados, l.raw_rows, l.distinct_rows,
       l.distinct_rows - COALESCE(sel.n, 0) AS not_selected,
       COALESCE(sel.n, 0) - COALESCE(stg.n, 0) AS duplicates,
       COALESCE(stg.n, 0) AS staged
FROM landed l
LEFT JOIN sel ON sel.run_id = l.run_id AND sel.tipo_microdados = l.tipo_microdados
LEFT JOIN stg ON stg.run_id = l.run_id AND stg.tipo_microdados = l.tipo_microdados
