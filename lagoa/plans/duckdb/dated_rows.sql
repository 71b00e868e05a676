-- uses: silver_load
SELECT *, CAST(CAST(ano AS BIGINT) * 100 + mes AS INT) AS sk_tempo
FROM silver_load
WHERE ano BETWEEN 2000 AND 2099 AND mes BETWEEN 1 AND 12
