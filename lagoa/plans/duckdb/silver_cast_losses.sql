-- uses: number_texts
SELECT
    column_name,
    raw_value,
    CASE
        WHEN column_name = 'velocidade' THEN if(speed IS NULL, 'nulled', NULL)
        WHEN whole IS NULL THEN 'nulled'
        WHEN trim(split_part(bare, '.', 2), '0') <> '' THEN 'cut'
    END AS loss,
    row_count
FROM number_texts
WHERE loss IS NOT NULL
