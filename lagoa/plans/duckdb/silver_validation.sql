-- uses: number_texts, dim_geo
WITH wholes AS (SELECT DISTINCT raw_value, whole FROM number_texts),
judged AS (
    SELECT *, list_filter([
        if(ano IN (SELECT raw_value FROM wholes WHERE whole BETWEEN 2000 AND 2099), NULL, 'ano'),
        if(mes IN (SELECT raw_value FROM wholes WHERE whole BETWEEN 1 AND 12), NULL, 'mes'),
        if(uf IN (SELECT uf FROM dim_geo WHERE regiao IS NOT NULL), NULL, 'uf'),
        if(regexp_full_match(codigo_ibge, '\d{7}'), NULL, 'codigo_ibge'),
        if(regexp_full_match(cnpj, '\d{14}'), NULL, 'cnpj'),
        if(tecnologia IS NOT NULL, NULL, 'tecnologia'),
        if(acessos IN (SELECT raw_value FROM wholes WHERE whole >= 0), NULL, 'acessos')
    ], lambda rule: rule IS NOT NULL) AS broken_rules
    FROM acessos_bronze
)
SELECT * FROM judged WHERE len(broken_rules) > 0
