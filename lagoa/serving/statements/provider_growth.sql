-- Each provider's accesses over time. The frames count calendar months, so an unreported month is
-- never stood in for by another.
WITH monthly AS (
    SELECT cnpj, sk_tempo, coalesce(sum(acessos), 0) AS total_acessos
    FROM dated_acessos
    WHERE cnpj IS NOT NULL
    GROUP BY cnpj, sk_tempo
),
indexed AS (SELECT *, sk_tempo DIV 100 * 12 + sk_tempo % 100 AS month_no FROM monthly),
compared AS (
    SELECT
        *,
        max(total_acessos) OVER (
            PARTITION BY cnpj ORDER BY month_no RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING
        ) AS month_before,
        max(total_acessos) OVER (
            PARTITION BY cnpj ORDER BY month_no RANGE BETWEEN 12 PRECEDING AND 12 PRECEDING
        ) AS year_before,
        avg(total_acessos) OVER (
            PARTITION BY cnpj ORDER BY month_no RANGE BETWEEN 11 PRECEDING AND CURRENT ROW
        ) AS mean_12m,
        max(total_acessos) OVER (PARTITION BY cnpj ORDER BY month_no) AS peak_so_far
    FROM indexed
)
SELECT
    cnpj,
    sk_tempo,
    total_acessos,
    try_divide(total_acessos - month_before, month_before) AS mom_growth,
    try_divide(total_acessos - year_before, year_before) AS yoy_growth,
    mean_12m,
    peak_so_far
FROM compared
