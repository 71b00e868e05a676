-- uses: dated_rows
SELECT
    sk_tempo,
    grouping(meio_de_acesso, tipo_pessoa, porte_prestadora)::INT AS omitted,
    meio_de_acesso, tipo_pessoa, porte_prestadora,
    sum(acessos)::BIGINT AS total_acessos,
    count(DISTINCT cnpj) AS providers
FROM dated_rows
GROUP BY sk_tempo, CUBE (meio_de_acesso, tipo_pessoa, porte_prestadora)
