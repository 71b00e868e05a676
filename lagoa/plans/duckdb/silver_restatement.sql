-- uses: silver_load, winning_lines
SELECT * FROM silver_load ANTI JOIN winning_lines USING (cnpj, codigo_ibge, ano, mes)
UNION ALL BY NAME
SELECT * EXCLUDE (line_id, sent_at, received_at) FROM winning_lines
