-- uses: dated_rows
WITH years AS (
    SELECT
        cnpj, codigo_ibge, ano,
        list({mes: mes, acessos: acessos}) AS lines,
        coalesce(list_sort(list(DISTINCT velocidade) FILTER (velocidade > 0)), []) AS speeds
    FROM dated_rows
    WHERE cnpj IS NOT NULL AND codigo_ibge IS NOT NULL
    GROUP BY ALL
),
summed AS (
    SELECT *, [
        list_sum([line.acessos FOR line IN lines IF line.mes = m])::BIGINT FOR m IN range(1, 13)
    ] AS monthly_acessos
    FROM years
)
SELECT
    cnpj, codigo_ibge, ano, monthly_acessos,
    list_count(monthly_acessos)::INT AS months_filled,
    if(months_filled > 0, list_position(monthly_acessos, list_max(monthly_acessos)), NULL)
        AS peak_mes,
    speeds
FROM summed
