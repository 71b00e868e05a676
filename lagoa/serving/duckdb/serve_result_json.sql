-- uses: fato_acessos
SELECT *
FROM (
    SELECT sk_tempo, cnpj, sum(total_acessos)::BIGINT AS total_acessos
    FROM fato_acessos
    GROUP BY sk_tempo, cnpj
)
JOIN dim_empresa USING (cnpj)
