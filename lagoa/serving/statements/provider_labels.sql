-- Provider months, ready for display. Texts are formatted once per group, after the aggregation.
WITH months AS (
    SELECT
        cnpj,
        empresa,
        make_date(sk_tempo DIV 100, sk_tempo % 100, 1) AS month_start,
        regexp_replace(cnpj, '[^0-9]', '') AS digits,
        sum(acessos) AS total_acessos
    FROM dated_acessos
    WHERE cnpj IS NOT NULL
    GROUP BY cnpj, empresa, sk_tempo
)
SELECT
    cnpj,
    empresa,
    month_start,
    last_day(month_start) AS month_end,
    CASE WHEN length(digits) BETWEEN 1 AND 14 THEN
        regexp_replace(lpad(digits, 14, '0'), '(..)(...)(...)(....)(..)', '$1.$2.$3/$4-$5')
    END AS cnpj_formatted,
    trim(regexp_replace(upper(empresa), r'[ \t\r\n\xA0]+', ' ')) AS name_clean,
    CASE WHEN total_acessos > 0 THEN log10(total_acessos) END AS log_acessos
FROM months
