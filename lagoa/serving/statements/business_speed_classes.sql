-- The business internet and dedicated-link facts of 2024 and 2025, labelled by top speed.
SELECT
    sk_tempo,
    codigo_ibge,
    cnpj,
    tipo_produto,
    total_acessos,
    CASE
        WHEN velocidade_maxima IS NULL THEN 'unknown'
        WHEN velocidade_maxima < 50 THEN 'basic'
        WHEN velocidade_maxima < 300 THEN 'fast'
        ELSE 'ultra'
    END AS speed_class
FROM fato_acessos
WHERE sk_tempo BETWEEN 202401 AND 202512
    AND tipo_pessoa LIKE '%Jurídica'
    AND tipo_produto IN ('INTERNET', 'LINK_DEDICADO')
