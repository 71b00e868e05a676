-- uses: silver_load, dim_geo_canonical, dim_empresa_history
SELECT
    sk_tempo,
    geo.codigo_ibge,
    geo.municipio,
    geo.uf,
    geo.regiao,
    versions.cnpj,
    versions.version_no,
    versions.grupo_economico,
    versions.porte_prestadora,
    tecnologia,
    meio_de_acesso,
    faixa_velocidade,
    tipo_pessoa,
    tipo_produto,
    count(*) AS row_count,
    sum(acessos)::BIGINT AS total_acessos,
    avg(velocidade::DOUBLE)::VARCHAR::DECIMAL(18, 2)::DOUBLE AS velocidade_media,
    min(velocidade::DOUBLE)::VARCHAR::DECIMAL(18, 2)::DOUBLE::FLOAT AS velocidade_minima,
    max(velocidade::DOUBLE)::VARCHAR::DECIMAL(18, 2)::DOUBLE::FLOAT AS velocidade_maxima
FROM (
    SELECT
        *,
        CASE WHEN ano BETWEEN 2000 AND 2099 AND mes BETWEEN 1 AND 12
            THEN ano::BIGINT * 100 + mes
        END::INT AS sk_tempo
    FROM silver_load
) AS lines
LEFT JOIN dim_geo_canonical AS geo ON geo.codigo_ibge = lines.codigo_ibge
LEFT JOIN dim_empresa_history AS versions
    ON versions.cnpj = lines.cnpj
    AND valid_from <= sk_tempo AND sk_tempo < coalesce(valid_to, 999999)
GROUP BY ALL
