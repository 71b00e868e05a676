-- uses: silver_load
SELECT DISTINCT codigo_ibge, municipio, uf, regiao FROM silver_load WHERE uf IS NOT NULL
