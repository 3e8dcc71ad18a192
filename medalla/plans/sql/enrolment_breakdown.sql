-- uses: fast_enrolment
SELECT situacao_matricula AS valor, CAST(SUM(matriculas) AS BIGINT) AS matriculas
FROM fast_enrolment GROUP BY 1
