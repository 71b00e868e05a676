-- uses: silver_load
WITH miswritten AS (
    SELECT
        cnpj,
        regexp_replace(cnpj, '[^0-9]', '', 'g') AS digits,
        count(*) AS row_count,
        coalesce(sum(acessos), 0)::BIGINT AS total_acessos
    FROM silver_load
    WHERE NOT regexp_full_match(cnpj, '[0-9]{14}')
    GROUP BY cnpj
),
repaired AS (
    SELECT
        cnpj,
        CASE WHEN length(digits) BETWEEN 1 AND 14 THEN lpad(digits, 14, '0') END AS repaired_cnpj,
        row_count,
        total_acessos
    FROM miswritten
)
SELECT *, coalesce(repaired_cnpj IN (SELECT cnpj FROM silver_load), false) AS confirmed
FROM repaired
