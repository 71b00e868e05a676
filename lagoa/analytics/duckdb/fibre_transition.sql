-- uses: dated_rows
WITH shares AS (
    SELECT
        codigo_ibge,
        sk_tempo,
        sum(if(meio_de_acesso = 'Fibra', acessos, 0)) / sum(acessos) AS share,
        max(if(share <= 0.5, sk_tempo, 0)) OVER (PARTITION BY codigo_ibge) AS last_behind
    FROM dated_rows
    WHERE acessos > 0 AND codigo_ibge IS NOT NULL
    GROUP BY codigo_ibge, sk_tempo
)
SELECT
    codigo_ibge,
    min(sk_tempo) AS first_month,
    max(sk_tempo) AS last_month,
    arg_min(share, sk_tempo) AS first_share,
    arg_max(share, sk_tempo) AS last_share,
    min(sk_tempo) FILTER (sk_tempo > last_behind) AS majority_since
FROM shares
GROUP BY codigo_ibge
