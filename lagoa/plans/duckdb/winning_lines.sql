-- The lines of the delivery that wins each slice.
-- uses: feed_lines
SELECT *
FROM feed_lines
WHERE cnpj IS NOT NULL AND codigo_ibge IS NOT NULL AND ano IS NOT NULL AND mes IS NOT NULL
QUALIFY delivery_id = first_value(delivery_id) OVER (
    PARTITION BY cnpj, codigo_ibge, ano, mes ORDER BY sent_at DESC NULLS LAST, delivery_id DESC
)
