-- uses: staged_efficiency
efficiency_status AS (
  SELECT run_id, instance_key, ano, instituicao, regiao, uf, municipio, sexo, cor_raca, renda_familiar, faixa_etaria,
         categoria_situacao, situacao_matricula, matricula_atendida, COUNT(*) AS registros
  FROM staged_efficiency
  GROUP BY ALL
)
