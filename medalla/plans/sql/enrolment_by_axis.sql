-- uses: staged_enrolment
SELECT eixo_tecnologico, subeixo_tecnologico, CAST(COUNT(*) AS BIGINT) AS matriculas,
       CAST(SUM(vagas_ofertadas) AS DECIMAL(28,6)) AS vagas_ofertadas, CAST(SUM(total_inscritos) AS DECIMAL(28,6)) AS inscritos
FROM staged_enrolment GROUP BY 1, 2
