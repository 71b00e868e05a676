-- uses: fato_acessos
SELECT *
FROM dim_empresa
WHERE cnpj IN (
    SELECT cnpj FROM fato_acessos
    EXCEPT
    SELECT cnpj FROM fato_acessos JOIN dim_tecnologia USING (sk_tecnologia)
    WHERE meio_de_acesso = 'Fibra'
)
