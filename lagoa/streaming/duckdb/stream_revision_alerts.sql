-- uses: silver_load, feed_lines
SELECT delivery_id, cnpj, codigo_ibge, ano, mes, published_acessos, delivered_acessos
FROM (
    SELECT
        delivery_id, cnpj, codigo_ibge, ano, mes,
        sum(coalesce(acessos, 0))::BIGINT AS delivered_acessos
    FROM feed_lines
    GROUP BY ALL
)
JOIN (
    SELECT cnpj, codigo_ibge, ano, mes, sum(acessos)::BIGINT AS published_acessos
    FROM silver_load
    GROUP BY ALL
) USING (cnpj, codigo_ibge, ano, mes)
WHERE published_acessos > 0 AND abs(delivered_acessos - published_acessos) > published_acessos / 2
