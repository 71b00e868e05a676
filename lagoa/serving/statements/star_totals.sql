-- Accesses by month, region, provider size and medium. Dimension rows that agree in key and in the
-- attribute asked for are joined once, with their number as a weight, instead of one by one.
WITH
regions AS (SELECT codigo_ibge, regiao, count(*) AS copies FROM dim_geo GROUP BY ALL),
sizes AS (SELECT cnpj, porte_prestadora, count(*) AS copies FROM dim_empresa GROUP BY ALL),
media AS (SELECT sk_tecnologia, meio_de_acesso, count(*) AS copies FROM dim_tecnologia GROUP BY ALL)
SELECT
    ano,
    mes,
    regiao,
    porte_prestadora,
    meio_de_acesso,
    sum(regions.copies * sizes.copies * media.copies) AS joined_rows,
    sum(regions.copies * sizes.copies * media.copies * total_acessos) AS total_acessos,
    max(velocidade_maxima) AS top_speed
FROM fato_acessos
JOIN dim_tempo USING (sk_tempo)
JOIN regions USING (codigo_ibge)
JOIN sizes USING (cnpj)
JOIN media USING (sk_tecnologia)
GROUP BY ano, mes, regiao, porte_prestadora, meio_de_acesso
