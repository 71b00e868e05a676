-- The holdings that exceed both their local market's mean and the overall mean. Markets are
-- matched with <=>, which lets all three uses of the holdings share one scan and lets Spark split
-- a crowded market over several tasks.
WITH
holdings AS (
    SELECT sk_tempo, codigo_ibge, cnpj, coalesce(sum(total_acessos), 0) AS total_acessos
    FROM fato_acessos
    GROUP BY sk_tempo, codigo_ibge, cnpj
),
compared AS (
    SELECT
        own.*,
        (
            SELECT avg(rival.total_acessos)
            FROM holdings AS rival
            WHERE rival.sk_tempo <=> own.sk_tempo AND rival.codigo_ibge <=> own.codigo_ibge
        ) AS local_mean,
        (SELECT avg(total_acessos) FROM holdings) AS overall_mean
    FROM holdings AS own
)
SELECT * FROM compared WHERE total_acessos > local_mean AND total_acessos > overall_mean
