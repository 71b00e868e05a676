-- Each text of the four numeric bronze columns, read both as an integer and as a speed.
WITH texts AS (
    SELECT column_name, raw_value, count(*) AS row_count
    FROM (SELECT ano, mes, velocidade, acessos FROM acessos_bronze)
    UNPIVOT (raw_value FOR column_name IN (ano, mes, velocidade, acessos))
    GROUP BY ALL
),
parsed AS (
    SELECT
        *,
        regexp_replace(raw_value, '^[\s\v]+|[\s\v]+$', '', 'g') AS bare,
        TRY_CAST(regexp_extract(bare, '^([+-]?\d+)(\.\d*)?$', 1) AS INT) AS whole,
        TRY_CAST(replace(
            regexp_extract(bare, '^[+-]?(\d+[.,]?\d*|[.,]\d+)([eE][+-]?\d+)?$'), ',', '.'
        ) AS FLOAT) AS speed
    FROM texts
)
SELECT * REPLACE (CASE WHEN isfinite(speed) THEN speed END AS speed) FROM parsed
