-- uses: staged_finance
finance_execution AS (
  SELECT run_id, instance_key, ano, nome_uo, uo, cod_acao, nome_acao, grupo_despesa, COUNT(*) AS registros,
         CAST(SUM(liquidacoes_totais) AS DECIMAL(28,6)) AS liquidacoes_totais
  FROM staged_finance
  GROUP BY ALL
)
