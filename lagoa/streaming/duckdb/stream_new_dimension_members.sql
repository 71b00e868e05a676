-- uses: dim_empresa
SELECT
    cnpj, empresa, grupo_economico, porte_prestadora,
    min(received_at) AS first_received_at,
    cnpj NOT IN (SELECT cnpj FROM dim_empresa) AS new_provider
FROM (FROM acessos_feed WHERE cnpj IS NOT NULL UNION ALL BY NAME FROM dim_empresa)
GROUP BY cnpj, empresa, grupo_economico, porte_prestadora
HAVING count(line_id) = count(*)
