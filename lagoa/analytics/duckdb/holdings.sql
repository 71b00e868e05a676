-- Each provider's positive accesses per municipality and month; n numbers the months.
-- uses: dated_rows
SELECT
    cnpj, codigo_ibge, sk_tempo,
    ano * 12 + mes - 1 AS n,
    sum(acessos)::BIGINT AS total,
    sum(if(porte_prestadora = 'Pequeno Porte', acessos, 0))::BIGINT AS small
FROM dated_rows
WHERE acessos > 0 AND cnpj IS NOT NULL AND codigo_ibge IS NOT NULL
GROUP BY ALL
