-- uses: holdings, feed_lines
WITH
expected AS (
    SELECT cnpj, codigo_ibge, total, sk_tempo + if(sk_tempo % 100 = 12, 89, 1) AS due
    FROM holdings
    WHERE sk_tempo = (SELECT max(sk_tempo) FROM holdings)
),
checked AS (
    SELECT
        *,
        NOT EXISTS (
            SELECT 1
            FROM feed_lines AS line
            WHERE line.cnpj = expected.cnpj
                AND line.codigo_ibge = expected.codigo_ibge
                AND line.ano = due // 100
                AND line.mes = due % 100
        ) AS missing
    FROM expected
)
SELECT
    cnpj,
    due::INT AS sk_tempo,
    count(*) AS expected_reports,
    count(*) FILTER (WHERE missing) AS missing_reports,
    (sum(total) FILTER (WHERE missing))::BIGINT AS missing_acessos
FROM checked
GROUP BY cnpj, due
HAVING missing_reports > 0
