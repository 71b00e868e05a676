-- uses: silver_load
WITH voted AS (
    SELECT
        *,
        count(municipio) OVER (PARTITION BY codigo_ibge, municipio) AS name_votes,
        count(regiao) OVER (PARTITION BY codigo_ibge, uf) AS state_votes
    FROM silver_load
    WHERE codigo_ibge IS NOT NULL
)
SELECT
    codigo_ibge,
    first(municipio ORDER BY name_votes DESC, municipio) AS municipio,
    first(uf ORDER BY state_votes DESC, uf) FILTER (state_votes > 0) AS uf,
    first(regiao ORDER BY state_votes DESC, uf) AS regiao,
    count(DISTINCT municipio) AS spellings,
    count(DISTINCT uf) FILTER (state_votes > 0) AS states
FROM voted
GROUP BY codigo_ibge
