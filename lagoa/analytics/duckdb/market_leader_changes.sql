-- uses: holdings
WITH leaders AS (
    SELECT codigo_ibge, sk_tempo, first(cnpj ORDER BY total DESC, cnpj) AS cnpj
    FROM holdings
    GROUP BY codigo_ibge, sk_tempo
),
islands AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY codigo_ibge ORDER BY sk_tempo)
            - row_number() OVER (PARTITION BY codigo_ibge, cnpj ORDER BY sk_tempo) AS island
    FROM leaders
)
SELECT
    codigo_ibge,
    min(sk_tempo) AS first_month,
    max(sk_tempo) AS last_month,
    cnpj,
    lag(cnpj) OVER (PARTITION BY codigo_ibge ORDER BY min(sk_tempo)) AS previous_cnpj,
    count(*)::INT AS months_led
FROM islands
GROUP BY codigo_ibge, cnpj, island
