-- Each state's monthly accesses, with one column per access medium.
SELECT
    sk_tempo,
    uf,
    coalesce(fibra, 0) AS fibra,
    coalesce(cabo_coaxial, 0) AS cabo_coaxial,
    coalesce(cabo_metalico, 0) AS cabo_metalico,
    coalesce(radio, 0) AS radio,
    coalesce(satelite, 0) AS satelite,
    coalesce(outros, 0) AS outros
FROM (
    SELECT
        sk_tempo,
        uf,
        acessos,
        CASE
            WHEN meio_de_acesso IN ('Fibra', 'Cabo Coaxial', 'Cabo Metálico', 'Rádio', 'Satélite')
                THEN meio_de_acesso
            ELSE 'outros'
        END AS medium
    FROM dated_acessos
)
PIVOT (
    sum(acessos) FOR medium IN (
        'Fibra' AS fibra,
        'Cabo Coaxial' AS cabo_coaxial,
        'Cabo Metálico' AS cabo_metalico,
        'Rádio' AS radio,
        'Satélite' AS satelite,
        'outros' AS outros
    )
)
