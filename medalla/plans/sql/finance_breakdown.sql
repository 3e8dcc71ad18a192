-- uses: finance_execution
SELECT grupo_despesa AS valor, CAST(SUM(liquidacoes_totais) AS DECIMAL(28,6)) AS liquidacoes_totais
FROM finance_execution GROUP BY 1
