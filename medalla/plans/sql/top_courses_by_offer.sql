-- uses: fast_enrolment
SELECT nome_curso, CAST(SUM(matriculas) AS BIGINT) AS matriculas,
       CAST(SUM(vagas_ofertadas) AS DECIMAL(28,6)) AS vagas_ofertadas, CAST(SUM(inscritos) AS DECIMAL(28,6)) AS inscritos,
       CAST(ROUND(SUM(inscritos) / NULLIF(SUM(vagas_ofertadas), 0), 2) AS DECIMAL(20,2)) AS inscritos_por_vaga
FROM fast_enrolment GROUP BY nome_curso
ORDER BY matriculas DESC NULLS LAST, inscritos DESC NULLS LAST, nome_curso ASC NULLS LAST
LIMIT 25
