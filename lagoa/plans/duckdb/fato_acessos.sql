-- uses: fact_groups, dim_tempo, dim_geo, dim_empresa, dim_tecnologia
SELECT
    sk_tempo, codigo_ibge, cnpj, sk_tecnologia, tipo_pessoa, tipo_produto,
    total_acessos, velocidade_media, velocidade_minima, velocidade_maxima
FROM fact_groups
JOIN dim_tempo USING (sk_tempo)
JOIN dim_geo USING (codigo_ibge)
JOIN dim_empresa USING (cnpj)
JOIN dim_tecnologia USING (sk_tecnologia)
