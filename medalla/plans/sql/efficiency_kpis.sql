-- uses: efficiency_status
SELECT CAST(COALESCE(SUM(registros), 0) AS BIGINT) AS registros,
       CAST(COALESCE(SUM(registros) FILTER (WHERE categoria_situacao = 'Concluintes'), 0) AS BIGINT) AS concluintes,
       CAST(COALESCE(SUM(registros) FILTER (WHERE categoria_situacao = 'Evadidos'), 0) AS BIGINT) AS evadidos,
       CAST(COALESCE(SUM(registros) FILTER (WHERE categoria_situacao = 'Em curso'), 0) AS BIGINT) AS em_curso
FROM efficiency_status
