-- uses: monthly_provider_versions
SELECT
    cnpj, empresa, grupo_economico, porte_prestadora,
    sk_tempo AS last_month,
    CASE
        WHEN bool_and(delivered) OVER (PARTITION BY cnpj) THEN 'inserted'
        WHEN delivered THEN 'replaced'
        ELSE 'kept'
    END AS merge_action
FROM monthly_provider_versions
QUALIFY row_number() OVER (PARTITION BY cnpj ORDER BY sk_tempo DESC, delivered DESC) = 1
