-- uses: staged_enrolment, staged_efficiency, staged_staff, staged_finance, fast_enrolment
WITH re AS (SELECT run_id, COUNT(*) n FROM enrol_src GROUP BY 1), rf AS (SELECT run_id, COUNT(*) n FROM efficiency_src GROUP BY 1),
     rs AS (SELECT run_id, COUNT(*) n FROM staff_src GROUP BY 1), rn AS (SELECT run_id, COUNT(*) n FROM finance_src GROUP BY 1),
     se AS (SELECT run_id, COUNT(*) n FROM staged_enrolment GROUP BY 1), sf AS (SELECT run_id, COUNT(*) n FROM staged_efficiency GROUP BY 1),
     ss AS (SELECT run_id, COUNT(*) n FROM staged_staff GROUP BY 1), sn AS (SELECT run_id, COUNT(*) n FROM staged_finance GROUP BY 1),
     cu AS (SELECT run_id, SUM(matriculas) n FROM fast_enrolment GROUP BY 1), qu AS (SELECT run_id, COUNT(*) n FROM quarantine GROUP BY 1)
SELECT r.run_id,
  COALESCE(re.n, 0) AS raw_enrolment, COALESCE(rf.n, 0) AS raw_efficiency, COALESCE(rs.n, 0) AS raw_staff,
  COALESCE(rn.n, 0) AS raw_finance,
  COALESCE(re.n, 0) + COALESCE(rf.n, 0) + COALESCE(rs.n, 0) + COALESCE(rn.n, 0) AS raw_total,
  COALESCE(se.n, 0) AS staging_enrolment, COALESCE(sf.n, 0) AS staging_efficiency, COALESCE(ss.n, 0) AS staging_staff,
  COALESCE(sn.n, 0) AS staging_finance,
  COALESCE(se.n, 0) + COALESCE(sf.n, 0) + COALESCE(ss.n, 0) + COALESCE(sn.n, 0) AS staging_total,
  CAST(COALESCE(cu.n, 0) AS BIGINT) AS curated_enrolment, COALESCE(qu.n, 0) AS quarantine_rows
FROM load_runs r
LEFT JOIN re USING (run_id) LEFT JOIN rf USING (run_id) LEFT JOIN rs USING (run_id) LEFT JOIN rn USING (run_id)
LEFT JOIN se USING (run_id) LEFT JOIN sf USING (run_id) LEFT JOIN ss USING (run_id) LEFT JOIN sn USING (run_id)
LEFT JOIN cu USING (run_id) LEFT JOIN qu USING (run_id)
