-- The fact's groups with their numbers of rows. Speeds are rounded by way of their decimal text.
-- uses: silver_load, technology_hashes
WITH totals AS (
    SELECT
        * EXCLUDE (municipio, velocidade, acessos),
        CAST(sum(acessos) AS BIGINT) AS total_acessos,
        avg(velocidade::DOUBLE)::VARCHAR::DECIMAL(18, 2)::DOUBLE AS velocidade_media,
        min(velocidade::DOUBLE)::VARCHAR::DECIMAL(18, 2)::DOUBLE::FLOAT AS velocidade_minima,
        max(velocidade::DOUBLE)::VARCHAR::DECIMAL(18, 2)::DOUBLE::FLOAT AS velocidade_maxima,
        count(*) AS silver_rows
    FROM silver_load
    GROUP BY ALL
)
SELECT
    totals.*,
    TRY_CAST(ano || lpad(CAST(mes AS VARCHAR), 2, '0') AS INT) AS sk_tempo,
    sk_tecnologia
FROM totals
JOIN technology_hashes AS hashes
    ON hashes.tecnologia IS NOT DISTINCT FROM totals.tecnologia
    AND hashes.meio_de_acesso IS NOT DISTINCT FROM totals.meio_de_acesso
    AND hashes.faixa_velocidade IS NOT DISTINCT FROM totals.faixa_velocidade
