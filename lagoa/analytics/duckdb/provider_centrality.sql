-- uses: silver_load
WITH RECURSIVE pairs AS (
    SELECT 'p' || cnpj AS a, 'm' || codigo_ibge AS b, sum(acessos) AS weight
    FROM silver_load
    WHERE acessos > 0 AND cnpj IS NOT NULL AND codigo_ibge IS NOT NULL
    GROUP BY ALL
),
arcs AS (
    SELECT a, b, weight / sum(weight) OVER (PARTITION BY a) AS part
    FROM (FROM pairs UNION ALL SELECT b, a, weight FROM pairs)
),
nodes AS (SELECT a AS node, count(*) AS degree, count(*) OVER () AS n FROM arcs GROUP BY a),
scores AS (
    SELECT node, n, 1 / n AS score, 0 AS step FROM nodes
    UNION ALL
    SELECT b, n, 0.15::DOUBLE / n + 0.85::DOUBLE * sum(score * part), step + 1
    FROM scores
    JOIN arcs ON a = node
    WHERE step < 20
    GROUP BY b, n, step
)
SELECT node[2:] AS cnpj, degree AS municipalities, score
FROM scores
JOIN nodes USING (node)
WHERE step = 20 AND starts_with(node, 'p')
