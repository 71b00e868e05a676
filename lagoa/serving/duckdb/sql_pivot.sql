-- uses: dated_rows
SELECT
    sk_tempo,
    uf,
    coalesce(sum(acessos) FILTER (meio_de_acesso = 'Fibra'), 0)::BIGINT AS fibra,
    coalesce(sum(acessos) FILTER (meio_de_acesso = 'Cabo Coaxial'), 0)::BIGINT AS cabo_coaxial,
    coalesce(sum(acessos) FILTER (meio_de_acesso = 'Cabo Metálico'), 0)::BIGINT AS cabo_metalico,
    coalesce(sum(acessos) FILTER (meio_de_acesso = 'Rádio'), 0)::BIGINT AS radio,
    coalesce(sum(acessos) FILTER (meio_de_acesso = 'Satélite'), 0)::BIGINT AS satelite,
    coalesce(sum(acessos), 0)::BIGINT - fibra - cabo_coaxial - cabo_metalico - radio - satelite
        AS outros
FROM dated_rows
GROUP BY sk_tempo, uf
