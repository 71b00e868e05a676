-- uses: dated_rows, monthly_provider_versions
SELECT
    sk_tempo,
    versions.grupo_economico,
    versions.porte_prestadora,
    count(DISTINCT cnpj) AS providers,
    coalesce(sum(acessos), 0)::BIGINT AS total_acessos
FROM dated_rows
JOIN monthly_provider_versions AS versions USING (cnpj, sk_tempo)
WHERE NOT delivered
GROUP BY ALL
