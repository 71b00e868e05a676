-- The attributes on most of a provider's rows of each month, for bronze and for the feed.
-- uses: typed_rows
SELECT
    line_id IS NOT NULL AS delivered,
    cnpj,
    ano * 100 + mes AS sk_tempo,
    empresa,
    grupo_economico,
    porte_prestadora
FROM typed_rows
WHERE cnpj IS NOT NULL AND ano BETWEEN 2000 AND 2099 AND mes BETWEEN 1 AND 12
GROUP BY delivered, cnpj, sk_tempo, empresa, grupo_economico, porte_prestadora
QUALIFY 1 = row_number() OVER (
    PARTITION BY delivered, cnpj, sk_tempo
    ORDER BY count(*) DESC, empresa, grupo_economico, porte_prestadora
)
