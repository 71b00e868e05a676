WITH footprints AS (
    SELECT cnpj, codigo_ibge, count(*) OVER (PARTITION BY cnpj) AS size
    FROM acessos_bronze
    WHERE cnpj IS NOT NULL AND codigo_ibge IS NOT NULL
    GROUP BY cnpj, codigo_ibge
    QUALIFY size >= 3
)
SELECT
    a.cnpj AS cnpj_a,
    b.cnpj AS cnpj_b,
    count(*) AS shared,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM footprints AS a
JOIN footprints AS b ON a.codigo_ibge = b.codigo_ibge AND a.cnpj < b.cnpj
GROUP BY a.cnpj, b.cnpj, a.size, b.size
HAVING similarity >= 0.5
