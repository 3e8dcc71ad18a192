-- uses: fast_enrolment
SELECT situacao_matricula, tipo_curso, CAST(SUM(matriculas) AS BIGINT) AS matriculas
FROM fast_enrolment GROUP BY 1, 2
ORDER BY matriculas DESC NULLS LAST, situacao_matricula ASC NULLS LAST, tipo_curso ASC NULLS LAST
LIMIT 30
