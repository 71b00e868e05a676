-- The providers that have facts, but none over fibre.
WITH
offered AS (SELECT DISTINCT cnpj, sk_tecnologia FROM fato_acessos),
active AS (SELECT DISTINCT cnpj FROM offered),
on_fibre AS (
    SELECT DISTINCT cnpj
    FROM offered
    WHERE sk_tecnologia IN (SELECT sk_tecnologia FROM dim_tecnologia WHERE meio_de_acesso = 'Fibra')
)
SELECT cnpj, empresa, grupo_economico, porte_prestadora
FROM dim_empresa
WHERE EXISTS (SELECT 1 FROM active WHERE active.cnpj = dim_empresa.cnpj)
    AND NOT EXISTS (SELECT 1 FROM on_fibre WHERE on_fibre.cnpj = dim_empresa.cnpj)
