SELECT DISTINCT cnpj, empresa, grupo_economico, porte_prestadora
FROM acessos_bronze
WHERE cnpj IS NOT NULL
