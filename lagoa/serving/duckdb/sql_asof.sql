-- uses: typed_rows
WITH totals AS (
    SELECT
        delivery_id, cnpj, codigo_ibge,
        ano * 100 + mes AS sk_tempo,
        sum(coalesce(acessos, 0))::BIGINT AS total_acessos
    FROM typed_rows
    WHERE ano BETWEEN 2000 AND 2099 AND mes BETWEEN 1 AND 12
        AND cnpj IS NOT NULL AND codigo_ibge IS NOT NULL
    GROUP BY ALL
)
SELECT delivered.*, loaded.sk_tempo AS prior_month, loaded.total_acessos AS prior_acessos
FROM (FROM totals WHERE delivery_id IS NOT NULL) AS delivered
ASOF LEFT JOIN (FROM totals WHERE delivery_id IS NULL) AS loaded
    ON delivered.cnpj = loaded.cnpj
    AND delivered.codigo_ibge = loaded.codigo_ibge
    AND delivered.sk_tempo > loaded.sk_tempo
