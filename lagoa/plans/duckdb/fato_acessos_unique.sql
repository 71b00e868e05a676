-- uses: matched_groups
SELECT
    sk_tempo, codigo_ibge, cnpj, sk_tecnologia, tipo_pessoa, tipo_produto,
    total_acessos, velocidade_media, velocidade_minima, velocidade_maxima
FROM matched_groups
WHERE least(in_tempo, in_geo, in_empresa, in_tecnologia) > 0
