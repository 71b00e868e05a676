-- uses: winning_lines
SELECT
    cnpj, codigo_ibge, ano, mes, delivery_id,
    count(*) AS line_count,
    sum(acessos)::BIGINT AS total_acessos,
    max(velocidade) AS top_speed
FROM winning_lines
GROUP BY ALL
