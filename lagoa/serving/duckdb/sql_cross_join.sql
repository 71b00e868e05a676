-- uses: dated_rows
WITH placed AS (
    SELECT * FROM dated_rows WHERE codigo_ibge IS NOT NULL AND meio_de_acesso IS NOT NULL
),
municipality_years AS (
    SELECT codigo_ibge, unnest((SELECT list(DISTINCT ano) FROM placed)) AS ano
    FROM (SELECT DISTINCT codigo_ibge FROM placed)
),
grid AS (
    SELECT *, unnest((SELECT list(DISTINCT meio_de_acesso) FROM placed)) AS meio_de_acesso
    FROM municipality_years
)
SELECT
    ano, codigo_ibge, meio_de_acesso,
    count(DISTINCT cnpj) AS providers,
    coalesce(sum(acessos), 0)::BIGINT AS access_months
FROM grid
LEFT JOIN placed USING (ano, codigo_ibge, meio_de_acesso)
GROUP BY ALL
