-- uses: holdings
SELECT
    codigo_ibge,
    sk_tempo,
    count(*) AS providers,
    sum(total)::BIGINT AS total_acessos,
    10000 * sum(share * share) AS hhi,
    list_sum(max(share, 3)) AS top3_share,
    sum(small) / sum(total) AS small_share
FROM (
    SELECT *, total / sum(total) OVER (PARTITION BY codigo_ibge, sk_tempo) AS share FROM holdings
)
GROUP BY codigo_ibge, sk_tempo
