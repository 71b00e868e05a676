-- uses: holdings
WITH spans AS (
    SELECT cnpj, codigo_ibge, unnest(range(min(n), max(n))) AS n
    FROM holdings
    GROUP BY cnpj, codigo_ibge
),
missing AS (FROM spans ANTI JOIN holdings USING (cnpj, codigo_ibge, n))
SELECT
    m.cnpj,
    m.codigo_ibge,
    (m.n // 12 * 100 + m.n % 12 + 1)::INT AS sk_tempo,
    a.sk_tempo AS month_before,
    b.sk_tempo AS month_after,
    b.n - a.n - 1 AS gap_months,
    (a.total * (b.n - m.n) + b.total * (m.n - a.n)) / (b.n - a.n) AS estimate
FROM missing AS m
ASOF JOIN holdings AS a ON a.cnpj = m.cnpj AND a.codigo_ibge = m.codigo_ibge AND m.n > a.n
ASOF JOIN holdings AS b ON b.cnpj = m.cnpj AND b.codigo_ibge = m.codigo_ibge AND m.n < b.n
