-- uses: silver_load
SELECT
    ano,
    count(*) AS row_count,
    count(regiao) AS with_regiao,
    sum(acessos)::BIGINT AS total_acessos,
    max(velocidade) AS top_speed
FROM silver_load
GROUP BY ano
