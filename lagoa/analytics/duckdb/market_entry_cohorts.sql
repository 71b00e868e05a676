-- uses: holdings
WITH members AS (
    SELECT *, min(n) OVER (PARTITION BY cnpj, codigo_ibge) AS born FROM holdings
),
ages AS (
    SELECT
        born,
        sk_tempo AS cohort_month,
        count(*) AS cohort_size,
        unnest(generate_series(born, (SELECT max(n) FROM holdings))) AS n
    FROM members
    WHERE members.n = born
    GROUP BY born, sk_tempo
)
SELECT
    cohort_month,
    (n - born)::INT AS age,
    cohort_size,
    count(total) AS active_pairs,
    count(total) / cohort_size AS retention,
    coalesce(sum(total), 0)::BIGINT AS total_acessos
FROM ages
LEFT JOIN members USING (born, n)
GROUP BY cohort_month, age, cohort_size
