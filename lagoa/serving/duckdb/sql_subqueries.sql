-- uses: fato_acessos_unique
SELECT
    *,
    avg(total_acessos) OVER (PARTITION BY sk_tempo, codigo_ibge) AS local_mean,
    avg(total_acessos) OVER () AS overall_mean
FROM (
    SELECT sk_tempo, codigo_ibge, cnpj, sum(coalesce(total_acessos, 0))::BIGINT AS total_acessos
    FROM fato_acessos_unique
    GROUP BY ALL
)
QUALIFY total_acessos > greatest(local_mean, overall_mean)
