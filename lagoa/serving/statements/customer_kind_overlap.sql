-- Where providers serve households against where they serve businesses, under all six set and bag
-- operations. Each follows from how often a pair is in either bag, so one aggregation serves all.
WITH bags AS (
    SELECT
        cnpj,
        codigo_ibge,
        count_if(tipo_pessoa = 'Pessoa Física') AS households,
        count_if(tipo_pessoa = 'Pessoa Jurídica') AS businesses
    FROM acessos
    WHERE tipo_pessoa IN ('Pessoa Física', 'Pessoa Jurídica')
    GROUP BY cnpj, codigo_ibge
)
SELECT operation, cnpj, codigo_ibge, copies
FROM bags
LATERAL VIEW explode(map(
    'union_all', households + businesses,
    'intersect_all', least(households, businesses),
    'except_all', households - businesses,
    'union', 1,
    'intersect', if(households > 0 AND businesses > 0, 1, 0),
    'except', if(businesses = 0, 1, 0)
)) AS operation, copies
WHERE copies > 0
