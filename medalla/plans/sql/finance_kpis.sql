-- uses: finance_execution
SELECT CAST(COALESCE(SUM(liquidacoes_totais), 0) AS DECIMAL(28,6)) AS liquidacoes_totais,
       COUNT(DISTINCT nome_uo) AS unidades, COUNT(DISTINCT cod_acao) AS acoes, COUNT(DISTINCT grupo_despesa) AS grupos
FROM finance_execution
