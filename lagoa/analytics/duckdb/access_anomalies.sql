-- uses: holdings
SELECT
    cnpj,
    codigo_ibge,
    this.sk_tempo,
    this.total AS total_acessos,
    median(past.total::DOUBLE) AS baseline,
    if(this.total > baseline, 'jump', 'drop') AS direction
FROM holdings AS this
JOIN holdings AS past USING (cnpj, codigo_ibge)
WHERE this.n - past.n BETWEEN 1 AND 6
GROUP BY cnpj, codigo_ibge, this.sk_tempo, this.total
HAVING count(*) >= 3 AND (this.total >= 5 * baseline OR 5 * this.total <= baseline)
