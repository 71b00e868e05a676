-- Monthly accesses and exact provider counts for every combination of medium, customer kind and
-- provider size. The cube is taken over each provider's totals, not over the report lines.
WITH providers AS (
    SELECT sk_tempo, meio_de_acesso, tipo_pessoa, porte_prestadora, cnpj, sum(acessos) AS acessos
    FROM dated_acessos
    GROUP BY sk_tempo, meio_de_acesso, tipo_pessoa, porte_prestadora, cnpj
)
SELECT
    sk_tempo,
    4 * grouping(meio_de_acesso) + 2 * grouping(tipo_pessoa) + grouping(porte_prestadora)
        AS omitted,
    meio_de_acesso,
    tipo_pessoa,
    porte_prestadora,
    sum(acessos) AS total_acessos,
    count(DISTINCT cnpj) AS providers
FROM providers
GROUP BY sk_tempo, CUBE (meio_de_acesso, tipo_pessoa, porte_prestadora)
