-- uses: silver_load
SELECT
    faixa_velocidade,
    CASE
        WHEN velocidade > 300 THEN 5
        WHEN velocidade > 50 THEN 4
        WHEN velocidade > 10 THEN 3
        WHEN velocidade > 1 THEN 2
        WHEN velocidade > 0 THEN 1
    END AS range_no,
    count(*) AS row_count,
    sum(acessos)::BIGINT AS total_acessos
FROM silver_load
GROUP BY ALL
