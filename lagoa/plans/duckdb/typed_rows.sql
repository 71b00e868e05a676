-- The bronze rows and the distinct feed lines, typed. Only feed lines have a line_id.
WITH texts AS (
    SELECT * FROM acessos_bronze UNION ALL BY NAME SELECT DISTINCT * FROM acessos_feed
),
numbers AS (
    SELECT * REPLACE (
        TRY_CAST(regexp_extract(ano, '^[\s\v]*([+-]?\d+)(\.\d*)?[\s\v]*$', 1) AS INT) AS ano,
        TRY_CAST(regexp_extract(mes, '^[\s\v]*([+-]?\d+)(\.\d*)?[\s\v]*$', 1) AS INT) AS mes,
        TRY_CAST(regexp_extract(acessos, '^[\s\v]*([+-]?\d+)(\.\d*)?[\s\v]*$', 1) AS INT)
            AS acessos,
        TRY_CAST(regexp_extract(
            replace(velocidade, ',', '.'),
            '^[\s\v]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\v]*$',
            1
        ) AS FLOAT) AS velocidade
    )
    FROM texts
)
SELECT
    * REPLACE (CASE WHEN isfinite(velocidade) THEN velocidade END AS velocidade),
    CASE
        WHEN uf IN ('AC', 'AP', 'AM', 'PA', 'RO', 'RR', 'TO') THEN 'Norte'
        WHEN uf IN ('AL', 'BA', 'CE', 'MA', 'PB', 'PE', 'PI', 'RN', 'SE') THEN 'Nordeste'
        WHEN uf IN ('DF', 'GO', 'MT', 'MS') THEN 'Centro-Oeste'
        WHEN uf IN ('ES', 'MG', 'RJ', 'SP') THEN 'Sudeste'
        WHEN uf IN ('PR', 'RS', 'SC') THEN 'Sul'
    END AS regiao
FROM numbers
