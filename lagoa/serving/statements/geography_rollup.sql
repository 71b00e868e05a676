-- Monthly accesses and speeds by municipality, with subtotals for state, region and country.
-- The subtotals are added up from the municipalities, so the report lines are not multiplied.
WITH municipalities AS (
    SELECT
        sk_tempo,
        regiao,
        uf,
        codigo_ibge,
        count(*) AS row_count,
        sum(acessos) AS total_acessos,
        sum(velocidade) AS speed_sum,
        count(velocidade) AS speed_count
    FROM dated_acessos
    GROUP BY sk_tempo, regiao, uf, codigo_ibge
)
SELECT
    sk_tempo,
    CASE
        WHEN grouping(regiao) = 1 THEN 'total'
        WHEN grouping(uf) = 1 THEN 'regiao'
        WHEN grouping(codigo_ibge) = 1 THEN 'uf'
        ELSE 'municipio'
    END AS geo_level,
    regiao,
    uf,
    codigo_ibge,
    sum(row_count) AS row_count,
    sum(total_acessos) AS total_acessos,
    try_divide(sum(speed_sum), sum(speed_count)) AS mean_speed
FROM municipalities
GROUP BY sk_tempo, ROLLUP (regiao, uf, codigo_ibge)
