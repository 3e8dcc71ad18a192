-- uses: fast_enrolment
SELECT ano, CAST(SUM(matriculas) AS BIGINT) AS matriculas,
       CAST(SUM(vagas_ofertadas) AS DECIMAL(28,6)) AS vagas_ofertadas, CAST(SUM(inscritos) AS DECIMAL(28,6)) AS inscritos
FROM fast_enrolment GROUP BY ano ORDER BY ano NULLS LAST
