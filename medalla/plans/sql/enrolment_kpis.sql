-- uses: fast_enrolment
SELECT CAST(COALESCE(SUM(matriculas), 0) AS BIGINT) AS matriculas,
       CAST(COALESCE(SUM(vagas_ofertadas), 0) AS DECIMAL(28,6)) AS vagas_ofertadas,
       CAST(COALESCE(SUM(inscritos), 0) AS DECIMAL(28,6)) AS inscritos,
       CAST(ROUND(COALESCE(SUM(inscritos), 0) / NULLIF(COALESCE(SUM(vagas_ofertadas), 0), 0), 2) AS DECIMAL(20,2)) AS inscritos_por_vaga
FROM fast_enrolment
