-- uses: dated_rows
WITH placed AS (
    SELECT
        *,
        sum(acessos) OVER (PARTITION BY sk_tempo, uf ORDER BY velocidade) AS at_or_below,
        sum(acessos) OVER (PARTITION BY sk_tempo, uf) AS in_all
    FROM dated_rows
    WHERE acessos > 0 AND velocidade > 0
)
SELECT
    sk_tempo,
    uf,
    sum(acessos)::BIGINT AS total_acessos,
    sum(velocidade::DOUBLE * acessos) / sum(acessos) AS mean_speed,
    min(velocidade) FILTER (10 * at_or_below >= in_all) AS p10,
    min(velocidade) FILTER (2 * at_or_below >= in_all) AS p50,
    min(velocidade) FILTER (10 * at_or_below >= 9 * in_all) AS p90
FROM placed
GROUP BY sk_tempo, uf
