-- uses: dated_rows
WITH monthly AS (
    SELECT cnpj, sk_tempo, ano * 12 + mes AS n, sum(coalesce(acessos, 0))::BIGINT AS total
    FROM dated_rows
    WHERE cnpj IS NOT NULL
    GROUP BY ALL
)
SELECT
    this.cnpj,
    this.sk_tempo,
    this.total AS total_acessos,
    max((this.total - past.total) / nullif(past.total, 0)) FILTER (this.n - past.n = 1)
        AS mom_growth,
    max((this.total - past.total) / nullif(past.total, 0)) FILTER (this.n - past.n = 12)
        AS yoy_growth,
    avg(past.total) FILTER (this.n - past.n < 12) AS mean_12m,
    max(past.total) AS peak_so_far
FROM monthly AS this
JOIN monthly AS past ON past.cnpj = this.cnpj AND past.n <= this.n
GROUP BY ALL
