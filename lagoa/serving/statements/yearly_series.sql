-- Each provider's year in a municipality as arrays: its twelve months and its speeds on offer.
WITH
by_speed AS (
    SELECT
        cnpj,
        codigo_ibge,
        ano,
        if(velocidade > 0, velocidade, NULL) AS speed,
        sum(acessos) FILTER (WHERE mes = 1) AS jan,
        sum(acessos) FILTER (WHERE mes = 2) AS feb,
        sum(acessos) FILTER (WHERE mes = 3) AS mar,
        sum(acessos) FILTER (WHERE mes = 4) AS apr,
        sum(acessos) FILTER (WHERE mes = 5) AS may,
        sum(acessos) FILTER (WHERE mes = 6) AS jun,
        sum(acessos) FILTER (WHERE mes = 7) AS jul,
        sum(acessos) FILTER (WHERE mes = 8) AS aug,
        sum(acessos) FILTER (WHERE mes = 9) AS sep,
        sum(acessos) FILTER (WHERE mes = 10) AS oct,
        sum(acessos) FILTER (WHERE mes = 11) AS nov,
        sum(acessos) FILTER (WHERE mes = 12) AS dec
    FROM dated_acessos
    WHERE cnpj IS NOT NULL AND codigo_ibge IS NOT NULL
    GROUP BY ALL
),
years AS (
    SELECT
        cnpj,
        codigo_ibge,
        ano,
        array(
            sum(jan), sum(feb), sum(mar), sum(apr), sum(may), sum(jun),
            sum(jul), sum(aug), sum(sep), sum(oct), sum(nov), sum(dec)
        ) AS monthly_acessos,
        sort_array(collect_list(speed)) AS speeds
    FROM by_speed
    GROUP BY cnpj, codigo_ibge, ano
)
SELECT
    cnpj,
    codigo_ibge,
    ano,
    monthly_acessos,
    array_size(array_compact(monthly_acessos)) AS months_filled,
    CAST(array_position(monthly_acessos, array_max(monthly_acessos)) AS INT) AS peak_mes,
    speeds
FROM years
