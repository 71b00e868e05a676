WITH
a AS (SELECT cnpj, codigo_ibge FROM acessos_bronze WHERE tipo_pessoa = 'Pessoa Física'),
b AS (SELECT cnpj, codigo_ibge FROM acessos_bronze WHERE tipo_pessoa = 'Pessoa Jurídica')
SELECT operation, cnpj, codigo_ibge, count(*) AS copies
FROM (
    SELECT 'union_all' AS operation, * FROM (FROM a UNION ALL FROM b)
    UNION ALL SELECT 'intersect_all', * FROM (FROM a INTERSECT ALL FROM b)
    UNION ALL SELECT 'except_all', * FROM (FROM a EXCEPT ALL FROM b)
    UNION ALL SELECT 'union', * FROM (FROM a UNION FROM b)
    UNION ALL SELECT 'intersect', * FROM (FROM a INTERSECT FROM b)
    UNION ALL SELECT 'except', * FROM (FROM a EXCEPT FROM b)
)
GROUP BY ALL
