-- uses: dated_rows
WITH monthly AS (
    SELECT ano, mes, cnpj, codigo_ibge, sum(coalesce(acessos, 0))::BIGINT AS total
    FROM dated_rows
    WHERE cnpj IS NOT NULL AND codigo_ibge IS NOT NULL
    GROUP BY ALL
),
years AS (SELECT ano FROM monthly INTERSECT SELECT ano + 1 FROM monthly)
SELECT
    years.ano,
    cnpj,
    codigo_ibge,
    max(total) FILTER (monthly.ano < years.ano) AS peak_before,
    max(total) FILTER (monthly.ano = years.ano) AS peak_now,
    if(peak_before IS NULL, 'entered', if(peak_now IS NULL, 'left', 'kept')) AS presence
FROM years
JOIN monthly ON monthly.ano BETWEEN years.ano - 1 AND years.ano
GROUP BY years.ano, cnpj, codigo_ibge
