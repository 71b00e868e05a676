-- uses: fato_acessos_unique
SELECT
    sk_tempo,
    cnpj,
    count(DISTINCT codigo_ibge) AS municipalities,
    count(DISTINCT sk_tecnologia) AS technologies,
    sum(total_acessos)::BIGINT AS total_acessos,
    sum(if(tipo_pessoa = 'Pessoa Jurídica', total_acessos, NULL))::BIGINT AS business_acessos
FROM fato_acessos_unique
GROUP BY sk_tempo, cnpj
HAVING municipalities >= 3
