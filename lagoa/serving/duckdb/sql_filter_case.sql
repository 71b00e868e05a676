-- uses: fato_acessos_unique
SELECT
    sk_tempo, codigo_ibge, cnpj, tipo_produto, total_acessos,
    CASE
        WHEN velocidade_maxima >= 300 THEN 'ultra'
        WHEN velocidade_maxima >= 50 THEN 'fast'
        WHEN velocidade_maxima IS NOT NULL THEN 'basic'
        ELSE 'unknown'
    END AS speed_class
FROM fato_acessos_unique
WHERE sk_tempo >= 202401
    AND sk_tempo <= 202512
    AND ends_with(tipo_pessoa, 'Jurídica')
    AND (tipo_produto = 'INTERNET' OR tipo_produto = 'LINK_DEDICADO')
