-- uses: silver_load
SELECT DISTINCT
    ano,
    mes,
    CAST(ceil(mes / 3) AS BIGINT) AS trimestre,
    CAST(ceil(mes / 6) AS BIGINT) AS semestre,
    TRY_CAST(ano || lpad(CAST(mes AS VARCHAR), 2, '0') AS INT) AS sk_tempo
FROM silver_load
WHERE ano IS NOT NULL AND mes IS NOT NULL
