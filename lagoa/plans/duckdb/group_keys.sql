-- One row per fact group and dimension.
-- uses: matched_groups
SELECT
    unnest(['dim_tempo', 'dim_geo', 'dim_empresa', 'dim_tecnologia']) AS dimension,
    unnest([sk_tempo::VARCHAR, codigo_ibge, cnpj, sk_tecnologia::VARCHAR]) AS key_value,
    unnest([in_tempo, in_geo, in_empresa, in_tecnologia]) AS dimension_rows,
    silver_rows,
    total_acessos
FROM matched_groups
