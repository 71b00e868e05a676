-- uses: monthly_provider_versions
WITH changes AS (
    SELECT *, [empresa, grupo_economico, porte_prestadora] AS version
    FROM monthly_provider_versions
    WHERE NOT delivered
    QUALIFY version IS DISTINCT FROM lag(version) OVER (PARTITION BY cnpj ORDER BY sk_tempo)
)
SELECT
    cnpj,
    (row_number() OVER provider)::INT AS version_no,
    empresa, grupo_economico, porte_prestadora,
    sk_tempo AS valid_from,
    lead(sk_tempo) OVER provider AS valid_to
FROM changes
WINDOW provider AS (PARTITION BY cnpj ORDER BY sk_tempo)
