-- uses: number_texts
SELECT
    raw_value,
    row_count,
    speed AS plain_speed,
    if(
        regexp_full_match(bare, '[1-9]\d{0,2}(\.\d{3})+(,\d+)?'),
        TRY_CAST(replace(replace(bare, '.', ''), ',', '.') AS FLOAT),
        speed
    ) AS repaired_speed,
    plain_speed IS DISTINCT FROM repaired_speed AS changed
FROM number_texts
WHERE column_name = 'velocidade'
