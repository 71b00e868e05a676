-- uses: matched_groups
WITH yields AS (
    SELECT
        *,
        in_tempo * in_geo * in_empresa * in_tecnologia AS n,
        coalesce(total_acessos, 0) AS total
    FROM matched_groups
)
SELECT
    ano,
    mes,
    sum(silver_rows)::BIGINT AS silver_rows,
    sum(if(regiao IS NULL, silver_rows, 0))::BIGINT AS no_region_rows,
    sum(total)::BIGINT AS silver_acessos,
    sum(if(n = 0, total, 0))::BIGINT AS lost_acessos,
    sum(if(n > 1, total * (n - 1), 0))::BIGINT AS added_acessos,
    sum(n)::BIGINT AS fact_rows,
    sum(total * n)::BIGINT AS fact_acessos
FROM yields
GROUP BY ano, mes
