-- uses: silver_load
SELECT
    ano, mes, cnpj, codigo_ibge, tecnologia, meio_de_acesso, faixa_velocidade, velocidade,
    tipo_pessoa, tipo_produto,
    count(*) AS row_count,
    count(DISTINCT acessos) AS distinct_counts,
    sum(acessos)::BIGINT AS total_acessos,
    max(acessos) AS max_acessos
FROM silver_load
GROUP BY ALL
HAVING count(*) > 1
