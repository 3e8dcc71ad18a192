-- uses: staged_enrolment
SELECT run_id, instance_key, ano, instituicao, regiao, uf, municipio, modalidade_ensino, tipo_curso, tipo_oferta, turno,
       eixo_tecnologico, subeixo_tecnologico, nome_curso, COUNT(*) AS matriculas,
       CAST(SUM(vagas_ofertadas) AS DECIMAL(28,6)) AS vagas_ofertadas,
       CAST(SUM(total_inscritos) AS DECIMAL(28,6)) AS inscritos
FROM staged_enrolment
GROUP BY ALL
