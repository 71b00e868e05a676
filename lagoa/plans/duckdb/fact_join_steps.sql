-- uses: matched_groups
WITH steps (step, dimension) AS (
    VALUES (0, NULL), (1, 'dim_tempo'), (2, 'dim_geo'), (3, 'dim_empresa'), (4, 'dim_tecnologia')
),
yields AS (
    SELECT
        unnest([0, 1, 2, 3, 4]) AS step,
        unnest([
            1,
            in_tempo,
            in_tempo * in_geo,
            in_tempo * in_geo * in_empresa,
            in_tempo * in_geo * in_empresa * in_tecnologia
        ]) AS n,
        total_acessos
    FROM matched_groups
)
SELECT
    step,
    dimension,
    coalesce(sum(n), 0)::BIGINT AS fact_rows,
    coalesce(sum(n * total_acessos), 0)::BIGINT AS total_acessos
FROM steps
LEFT JOIN yields USING (step)
GROUP BY step, dimension
