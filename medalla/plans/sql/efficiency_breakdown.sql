-- uses: efficiency_status
SELECT categoria_situacao AS valor, CAST(SUM(registros) AS BIGINT) AS registros FROM efficiency_status GROUP BY 1
