-- Facts with the same four keys have the same partners, so they are counted before the joins.
-- uses: fato_acessos
WITH facts AS MATERIALIZED (
    SELECT
        sk_tempo, codigo_ibge, cnpj, sk_tecnologia,
        count(*) AS fact_rows,
        sum(total_acessos) AS acessos,
        max(velocidade_maxima) AS speed
    FROM fato_acessos
    GROUP BY ALL
)
SELECT
    ano, mes, regiao, porte_prestadora, meio_de_acesso,
    sum(fact_rows)::BIGINT AS joined_rows,
    sum(acessos)::BIGINT AS total_acessos,
    max(speed) AS top_speed
FROM facts
JOIN dim_tempo USING (sk_tempo)
JOIN dim_geo USING (codigo_ibge)
JOIN dim_empresa USING (cnpj)
JOIN dim_tecnologia USING (sk_tecnologia)
GROUP BY ALL
