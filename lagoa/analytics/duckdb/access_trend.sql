-- uses: dated_rows
WITH points AS (
    SELECT
        codigo_ibge,
        meio_de_acesso,
        ano * 12 + mes - min(ano * 12 + mes) OVER (PARTITION BY codigo_ibge, meio_de_acesso) AS x,
        sum(acessos) AS y
    FROM dated_rows
    WHERE acessos > 0 AND codigo_ibge IS NOT NULL AND meio_de_acesso IS NOT NULL
    GROUP BY codigo_ibge, meio_de_acesso, ano, mes
)
SELECT
    codigo_ibge,
    meio_de_acesso,
    count(*)::INT AS months,
    regr_slope(y, x) AS slope,
    regr_intercept(y, x) AS intercept,
    if(min(y) < max(y), regr_r2(y, x), NULL) AS r2
FROM points
GROUP BY codigo_ibge, meio_de_acesso
HAVING count(*) >= 3
