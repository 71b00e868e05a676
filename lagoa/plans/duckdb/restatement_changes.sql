-- uses: silver_load, winning_lines
WITH delivered AS (
    SELECT cnpj, codigo_ibge, ano, mes, delivery_id, count(*) AS n, sum(acessos) AS total
    FROM winning_lines
    GROUP BY ALL
),
loaded AS (
    SELECT cnpj, codigo_ibge, ano, mes, count(*) AS n, sum(acessos) AS total
    FROM silver_load
    GROUP BY ALL
)
SELECT
    cnpj, codigo_ibge, ano, mes, delivery_id,
    coalesce(loaded.n, 0) AS old_rows,
    coalesce(loaded.total, 0)::BIGINT AS old_acessos,
    delivered.n AS new_rows,
    coalesce(delivered.total, 0)::BIGINT AS new_acessos,
    CASE
        WHEN old_rows = 0 THEN 'new'
        WHEN new_acessos > old_acessos THEN 'up'
        WHEN new_acessos < old_acessos THEN 'down'
        ELSE 'same'
    END AS change_kind
FROM delivered
LEFT JOIN loaded USING (cnpj, codigo_ibge, ano, mes)
