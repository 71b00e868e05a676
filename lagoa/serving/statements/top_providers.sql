-- The five largest providers of each state and month, ties included, with their shares. The
-- state's total is joined rather than taken over a window, so that Spark can drop all but each
-- task's leaders before it brings a state's providers together.
WITH
providers AS (
    SELECT sk_tempo, uf, cnpj, sum(acessos) AS total_acessos
    FROM dated_acessos
    WHERE acessos > 0 AND cnpj IS NOT NULL AND uf IS NOT NULL
    GROUP BY sk_tempo, uf, cnpj
),
states AS (
    SELECT sk_tempo, uf, sum(total_acessos) AS state_acessos FROM providers GROUP BY sk_tempo, uf
),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY sk_tempo, uf ORDER BY total_acessos DESC) AS provider_rank
    FROM providers
)
SELECT sk_tempo, uf, cnpj, total_acessos, provider_rank, total_acessos / state_acessos AS share
FROM ranked
JOIN states USING (sk_tempo, uf)
WHERE provider_rank <= 5
