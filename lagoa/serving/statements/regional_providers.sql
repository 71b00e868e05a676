-- Per month, the providers that serve at least three municipalities.
-- Municipalities and technologies are listed apart. For two DISTINCT counts in one aggregate, Spark
-- would triple the fact's rows and hold the groups of all three copies in the same task.
WITH served AS (
    SELECT
        sk_tempo,
        cnpj,
        codigo_ibge,
        NULL AS sk_tecnologia,
        sum(total_acessos) AS total_acessos,
        sum(total_acessos) FILTER (WHERE tipo_pessoa = 'Pessoa Jurídica') AS business_acessos
    FROM fato_acessos
    GROUP BY sk_tempo, cnpj, codigo_ibge
    UNION ALL
    SELECT sk_tempo, cnpj, NULL, sk_tecnologia, NULL, NULL
    FROM fato_acessos
    GROUP BY sk_tempo, cnpj, sk_tecnologia
)
SELECT
    sk_tempo,
    cnpj,
    count(codigo_ibge) AS municipalities,
    count(sk_tecnologia) AS technologies,
    sum(total_acessos) AS total_acessos,
    sum(business_acessos) AS business_acessos
FROM served
GROUP BY sk_tempo, cnpj
HAVING municipalities >= 3
