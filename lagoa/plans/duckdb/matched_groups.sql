-- The fact's groups with the number of rows that match them in each dimension.
-- uses: counted_groups, dim_tempo, dim_geo, dim_empresa, dim_tecnologia
SELECT
    *,
    (SELECT count(*) FROM dim_tempo d WHERE d.sk_tempo = g.sk_tempo) AS in_tempo,
    (SELECT count(*) FROM dim_geo d WHERE d.codigo_ibge = g.codigo_ibge) AS in_geo,
    (SELECT count(*) FROM dim_empresa d WHERE d.cnpj = g.cnpj) AS in_empresa,
    (SELECT count(*) FROM dim_tecnologia d WHERE d.sk_tecnologia = g.sk_tecnologia)
        AS in_tecnologia
FROM counted_groups AS g
