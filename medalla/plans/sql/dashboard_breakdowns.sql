-- uses: fast_enrolment, efficiency_status, staff_headcount, finance_execution
SELECT 'matriculas' AS painel, 'ano' AS dimensao, CAST(ano AS VARCHAR) AS valor, CAST(SUM(matriculas) AS DECIMAL(28,6)) AS total FROM fast_enrolment GROUP BY ano
UNION ALL
SELECT 'matriculas' AS painel, 'instituicao' AS dimensao, CAST(instituicao AS VARCHAR) AS valor, CAST(SUM(matriculas) AS DECIMAL(28,6)) AS total FROM fast_enrolment GROUP BY instituicao
UNION ALL
SELECT 'matriculas' AS painel, 'regiao' AS dimensao, CAST(regiao AS VARCHAR) AS valor, CAST(SUM(matriculas) AS DECIMAL(28,6)) AS total FROM fast_enrolment GROUP BY regiao
UNION ALL
SELECT 'matriculas' AS painel, 'uf' AS dimensao, CAST(uf AS VARCHAR) AS valor, CAST(SUM(matriculas) AS DECIMAL(28,6)) AS total FROM fast_enrolment GROUP BY uf
UNION ALL
SELECT 'matriculas' AS painel, 'sexo' AS dimensao, CAST(sexo AS VARCHAR) AS valor, CAST(SUM(matriculas) AS DECIMAL(28,6)) AS total FROM fast_enrolment GROUP BY sexo
UNION ALL
SELECT 'matriculas' AS painel, 'cor_raca' AS dimensao, CAST(cor_raca AS VARCHAR) AS valor, CAST(SUM(matriculas) AS DECIMAL(28,6)) AS total FROM fast_enrolment GROUP BY cor_raca
UNION ALL
SELECT 'matriculas' AS painel, 'faixa_etaria' AS dimensao, CAST(faixa_etaria AS VARCHAR) AS valor, CAST(SUM(matriculas) AS DECIMAL(28,6)) AS total FROM fast_enrolment GROUP BY faixa_etaria
UNION ALL
SELECT 'matriculas' AS painel, 'renda_familiar' AS dimensao, CAST(renda_familiar AS VARCHAR) AS valor, CAST(SUM(matriculas) AS DECIMAL(28,6)) AS total FROM fast_enrolment GROUP BY renda_familiar
UNION ALL
SELECT 'matriculas' AS painel, 'situacao_matricula' AS dimensao, CAST(situacao_matricula AS VARCHAR) AS valor, CAST(SUM(matriculas) AS DECIMAL(28,6)) AS total FROM fast_enrolment GROUP BY situacao_matricula
UNION ALL
SELECT 'matriculas' AS painel, 'modalidade_ensino' AS dimensao, CAST(modalidade_ensino AS VARCHAR) AS valor, CAST(SUM(matriculas) AS DECIMAL(28,6)) AS total FROM fast_enrolment GROUP BY modalidade_ensino
UNION ALL
SELECT 'matriculas' AS painel, 'tipo_curso' AS dimensao, CAST(tipo_curso AS VARCHAR) AS valor, CAST(SUM(matriculas) AS DECIMAL(28,6)) AS total FROM fast_enrolment GROUP BY tipo_curso
UNION ALL
SELECT 'matriculas' AS painel, 'turno' AS dimensao, CAST(turno AS VARCHAR) AS valor, CAST(SUM(matriculas) AS DECIMAL(28,6)) AS total FROM fast_enrolment GROUP BY turno
UNION ALL
SELECT 'matriculas' AS painel, 'nome_curso' AS dimensao, CAST(nome_curso AS VARCHAR) AS valor, CAST(SUM(matriculas) AS DECIMAL(28,6)) AS total FROM fast_enrolment GROUP BY nome_curso
UNION ALL
SELECT 'eficiencia' AS painel, 'categoria_situacao' AS dimensao, CAST(categoria_situacao AS VARCHAR) AS valor, CAST(SUM(registros) AS DECIMAL(28,6)) AS total FROM efficiency_status GROUP BY categoria_situacao
UNION ALL
SELECT 'eficiencia' AS painel, 'uf' AS dimensao, CAST(uf AS VARCHAR) AS valor, CAST(SUM(registros) AS DECIMAL(28,6)) AS total FROM efficiency_status GROUP BY uf
UNION ALL
SELECT 'servidores' AS painel, 'titulacao' AS dimensao, CAST(titulacao AS VARCHAR) AS valor, CAST(SUM(servidores) AS DECIMAL(28,6)) AS total FROM staff_headcount GROUP BY titulacao
UNION ALL
SELECT 'servidores' AS painel, 'jornada_trabalho' AS dimensao, CAST(jornada_trabalho AS VARCHAR) AS valor, CAST(SUM(servidores) AS DECIMAL(28,6)) AS total FROM staff_headcount GROUP BY jornada_trabalho
UNION ALL
SELECT 'servidores' AS painel, 'vinculo_carreira' AS dimensao, CAST(vinculo_carreira AS VARCHAR) AS valor, CAST(SUM(servidores) AS DECIMAL(28,6)) AS total FROM staff_headcount GROUP BY vinculo_carreira
UNION ALL
SELECT 'servidores' AS painel, 'instituicao' AS dimensao, CAST(instituicao AS VARCHAR) AS valor, CAST(SUM(servidores) AS DECIMAL(28,6)) AS total FROM staff_headcount GROUP BY instituicao
UNION ALL
SELECT 'financeiro' AS painel, 'grupo_despesa' AS dimensao, CAST(grupo_despesa AS VARCHAR) AS valor, CAST(SUM(liquidacoes_totais) AS DECIMAL(28,6)) AS total FROM finance_execution GROUP BY grupo_despesa
UNION ALL
SELECT 'financeiro' AS painel, 'nome_uo' AS dimensao, CAST(nome_uo AS VARCHAR) AS valor, CAST(SUM(liquidacoes_totais) AS DECIMAL(28,6)) AS total FROM finance_execution GROUP BY nome_uo
UNION ALL
SELECT 'financeiro' AS painel, 'nome_acao' AS dimensao, CAST(nome_acao AS VARCHAR) AS valor, CAST(SUM(liquidacoes_totais) AS DECIMAL(28,6)) AS total FROM finance_execution GROUP BY nome_acao
