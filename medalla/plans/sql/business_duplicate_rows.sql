WITH d AS (
  SELECT DISTINCT download_id, source_row_number, ano, instituicao, regiao, uf, municipio, codigo_da_matricula,
         codigo_do_municipio_com_dv, unidade_de_ensino, sexo, cor_raca, renda_familiar, faixa_etaria, idade,
         situacao_de_matricula, modalidade_de_ensino, tipo_de_curso, tipo_de_oferta, turno, eixo_tecnologico,
         subeixo_tecnologico, nome_de_curso, total_de_inscritos, vagas_ofertadas, carga_horaria,
         data_de_inicio_do_ciclo, fonte_de_financiamento
  FROM enrol_src)
SELECT download_id, MIN(source_row_number) AS first_row_number, list_sort(list(source_row_number)) AS row_numbers,
       COUNT(*) AS copies
FROM d
GROUP BY download_id, ano, instituicao, regiao, uf, municipio, codigo_da_matricula, codigo_do_municipio_com_dv,
         unidade_de_ensino, sexo, cor_raca, renda_familiar, faixa_etaria, idade, situacao_de_matricula,
         modalidade_de_ensino, tipo_de_curso, tipo_de_oferta, turno, eixo_tecnologico, subeixo_tecnologico,
         nome_de_curso, total_de_inscritos, vagas_ofertadas, carga_horaria, data_de_inicio_do_ciclo,
         fonte_de_financiamento
HAVING COUNT(*) >= 2
