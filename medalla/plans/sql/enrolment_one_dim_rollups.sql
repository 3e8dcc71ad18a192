-- uses: fast_enrolment
WITH sets(rollup, d_sexo, d_cor, d_faixa, d_renda, d_tipo, d_mod, d_turno, d_curso, d_sit) AS (
  VALUES ('org', false, false, false, false, false, false, false, false, false),
         ('sexo', true, false, false, false, false, false, false, false, false),
         ('cor_raca', false, true, false, false, false, false, false, false, false),
         ('faixa_etaria', false, false, true, false, false, false, false, false, false),
         ('renda', false, false, false, true, false, false, false, false, false),
         ('tipo_curso', false, false, false, false, true, false, false, false, false),
         ('modalidade', false, false, false, false, false, true, false, false, false),
         ('turno', false, false, false, false, false, false, true, false, false),
         ('curso', false, false, false, false, false, false, false, true, false),
         ('situacao', false, false, false, false, false, false, false, false, true),
         ('situacao_tipo', false, false, false, false, true, false, false, false, true))
SELECT s.rollup, f.run_id, f.instance_key, f.ano, f.instituicao, f.regiao,
       CASE WHEN d_sexo THEN sexo END AS sexo, CASE WHEN d_cor THEN cor_raca END AS cor_raca,
       CASE WHEN d_faixa THEN faixa_etaria END AS faixa_etaria, CASE WHEN d_renda THEN renda_familiar END AS renda_familiar,
       CASE WHEN d_tipo THEN tipo_curso END AS tipo_curso, CASE WHEN d_mod THEN modalidade_ensino END AS modalidade_ensino,
       CASE WHEN d_turno THEN turno END AS turno, CASE WHEN d_curso THEN nome_curso END AS nome_curso,
       CASE WHEN d_sit THEN situacao_matricula END AS situacao_matricula,
       CAST(SUM(matriculas) AS BIGINT) AS matriculas, CAST(SUM(vagas_ofertadas) AS DECIMAL(28,6)) AS vagas_ofertadas,
       CAST(SUM(inscritos) AS DECIMAL(28,6)) AS inscritos
FROM fast_enrolment f CROSS JOIN sets s
GROUP BY ALL
