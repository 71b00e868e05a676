SELECT cnpj, count(*) AS estimated_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM acessos_bronze
WHERE cnpj IS NOT NULL
GROUP BY cnpj
QUALIFY 100 * estimated_rows >= total_rows
