-- Each provider's monthly accesses, beside every name that it has had.
SELECT totals.*, dim_empresa.*
FROM (
    SELECT sk_tempo, cnpj, sum(total_acessos) AS total_acessos
    FROM fato_acessos
    GROUP BY sk_tempo, cnpj
) AS totals
JOIN dim_empresa ON dim_empresa.cnpj = totals.cnpj
