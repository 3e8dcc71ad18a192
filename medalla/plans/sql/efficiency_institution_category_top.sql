-- uses: efficiency_status
SELECT instituicao, categoria_situacao, CAST(SUM(registros) AS BIGINT) AS registros
FROM efficiency_status GROUP BY 1, 2
ORDER BY registros DESC NULLS LAST, instituicao ASC NULLS LAST, categoria_situacao ASC NULLS LAST
LIMIT 25
