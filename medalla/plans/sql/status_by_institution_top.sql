-- uses: fast_enrolment
SELECT instituicao, situacao_matricula, CAST(SUM(matriculas) AS BIGINT) AS matriculas
FROM fast_enrolment GROUP BY 1, 2
ORDER BY matriculas DESC NULLS LAST, instituicao ASC NULLS LAST, situacao_matricula ASC NULLS LAST
LIMIT 50
