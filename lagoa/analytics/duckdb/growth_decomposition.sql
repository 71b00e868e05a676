-- uses: holdings
WITH months AS (SELECT DISTINCT sk_tempo, n FROM holdings WHERE n - 1 IN (SELECT n FROM holdings)),
compared AS (
    SELECT cnpj, n, coalesce(earlier.total, 0) AS a, coalesce(holdings.total, 0) AS b
    FROM holdings
    FULL JOIN (SELECT * REPLACE (n + 1 AS n) FROM holdings) AS earlier USING (cnpj, codigo_ibge, n)
)
SELECT
    cnpj,
    sk_tempo,
    sum(a)::BIGINT AS opening,
    sum(if(a = 0, b, 0))::BIGINT AS entered,
    sum(if(b = 0, a, 0))::BIGINT AS exited,
    sum(if(a > 0, greatest(b - a, 0), 0))::BIGINT AS grown,
    sum(if(b > 0, greatest(a - b, 0), 0))::BIGINT AS shrunk,
    sum(b)::BIGINT AS closing
FROM compared
JOIN months USING (n)
GROUP BY cnpj, sk_tempo
