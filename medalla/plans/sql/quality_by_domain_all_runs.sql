-- uses: staged_all
SELECT tipo_microdados, COUNT(*) AS registros,
  COUNT(*) FILTER (WHERE instituicao IS NULL) AS sem_instituicao,
  COUNT(*) FILTER (WHERE uf IS NULL) AS sem_uf,
  COUNT(*) FILTER (WHERE sexo IS NULL) AS sem_sexo,
  COUNT(*) FILTER (WHERE (tipo_microdados = 'Matrículas' AND total_inscritos IS NULL)
                      OR (tipo_microdados = 'Servidores' AND numero_registros IS NULL)
                      OR (tipo_microdados = 'Financeiro' AND liquidacoes_totais IS NULL)) AS sem_valor
FROM staged_all
GROUP BY tipo_microdados
