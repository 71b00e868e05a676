-- uses: fato_acessos
SELECT 'dim_tempo' AS table_name, 5 AS column_count, count(*) AS row_count FROM dim_tempo
UNION ALL SELECT 'dim_geo', 4, count(*) FROM dim_geo
UNION ALL SELECT 'dim_empresa', 4, count(*) FROM dim_empresa
UNION ALL SELECT 'dim_tecnologia', 4, count(*) FROM dim_tecnologia
UNION ALL SELECT 'fato_acessos', 10, count(*) FROM fato_acessos
