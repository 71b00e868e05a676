-- uses: dated_rows
SELECT
    sk_tempo,
    CASE grouping(regiao, uf, codigo_ibge)
        WHEN 0 THEN 'municipio' WHEN 1 THEN 'uf' WHEN 3 THEN 'regiao' ELSE 'total'
    END AS geo_level,
    regiao, uf, codigo_ibge,
    count(*) AS row_count,
    sum(acessos)::BIGINT AS total_acessos,
    avg(velocidade::DOUBLE) AS mean_speed
FROM dated_rows
GROUP BY sk_tempo, ROLLUP (regiao, uf, codigo_ibge)
