-- uses: dated_rows
WITH months AS (
    SELECT
        cnpj,
        empresa,
        make_date(ano, mes, 1) AS month_start,
        regexp_replace(cnpj, '\D', '', 'g') AS digits,
        lpad(digits, 14, '0') AS id,
        sum(acessos) AS total
    FROM dated_rows
    WHERE cnpj IS NOT NULL
    GROUP BY cnpj, empresa, ano, mes
)
SELECT
    cnpj,
    empresa,
    month_start,
    last_day(month_start) AS month_end,
    CASE WHEN length(digits) BETWEEN 1 AND 14 THEN
        format('{}.{}.{}/{}-{}', id[1:2], id[3:5], id[6:8], id[9:12], id[13:14])
    END AS cnpj_formatted,
    trim(regexp_replace(upper(empresa), '[ \t\r\n\x{A0}]+', ' ', 'g'), ' ') AS name_clean,
    CASE WHEN total > 0 THEN log10(total) END AS log_acessos
FROM months
