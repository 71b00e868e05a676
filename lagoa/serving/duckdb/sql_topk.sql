-- uses: fato_acessos_unique
SELECT
    (row_number() OVER (ORDER BY total_acessos DESC, sk_tempo, cnpj, codigo_ibge))::INT AS place,
    *
FROM (
    SELECT sk_tempo, cnpj, codigo_ibge, sum(total_acessos)::BIGINT AS total_acessos
    FROM fato_acessos_unique
    GROUP BY ALL
)
WHERE total_acessos IS NOT NULL
QUALIFY place <= 100
