-- uses: typed_rows
SELECT uf, * EXCLUDE (uf, line_id, delivery_id, sent_at, received_at), line_id
FROM typed_rows
WINDOW plan AS (
    PARTITION BY
        ano, mes, cnpj, codigo_ibge, tecnologia, meio_de_acesso, faixa_velocidade, velocidade,
        tipo_pessoa, tipo_produto
    ORDER BY sent_at DESC NULLS LAST, line_id DESC NULLS LAST
)
QUALIFY line_id IS NOT DISTINCT FROM first_value(line_id) OVER plan
