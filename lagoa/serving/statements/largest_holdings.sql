-- The 100 largest monthly holdings of one provider in one municipality. Each task keeps its own
-- best 100, and only the final 100 are numbered.
WITH largest AS (
    SELECT sk_tempo, cnpj, codigo_ibge, sum(total_acessos) AS total_acessos
    FROM fato_acessos
    WHERE total_acessos IS NOT NULL
    GROUP BY sk_tempo, cnpj, codigo_ibge
    ORDER BY total_acessos DESC, sk_tempo, cnpj, codigo_ibge
    LIMIT 100
)
SELECT row_number() OVER (ORDER BY total_acessos DESC, sk_tempo, cnpj, codigo_ibge) AS place, *
FROM largest
