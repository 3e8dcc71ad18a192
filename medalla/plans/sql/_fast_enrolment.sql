-- uses: staged_enrolment
fast_enrolment AS (
  SELECT run_id, instance_key, ano, instituicao, regiao, uf, municipio, sexo, cor_raca, renda_familiar, faixa_etaria,
         situacao_matricula, modalidade_ensino, tipo_curso, tipo_oferta, turno, nome_curso,
         COUNT(*) AS matriculas,
         CAST(SUM(vagas_ofertadas) AS DECIMAL(28,6)) AS vagas_ofertadas,
         CAST(SUM(total_inscritos) AS DECIMAL(28,6)) AS inscritos
  FROM staged_enrolment
  GROUP BY ALL
)
