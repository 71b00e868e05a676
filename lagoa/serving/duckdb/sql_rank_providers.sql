-- uses: dated_rows
SELECT
    sk_tempo, uf, cnpj,
    sum(acessos)::BIGINT AS total_acessos,
    (rank() OVER (PARTITION BY sk_tempo, uf ORDER BY sum(acessos) DESC))::INT AS provider_rank,
    sum(acessos) / sum(sum(acessos)) OVER (PARTITION BY sk_tempo, uf) AS share
FROM dated_rows
WHERE acessos > 0 AND cnpj IS NOT NULL AND uf IS NOT NULL
GROUP BY sk_tempo, uf, cnpj
QUALIFY provider_rank <= 5
