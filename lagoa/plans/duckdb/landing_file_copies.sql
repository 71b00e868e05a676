-- uses: landing_file_selection
SELECT
    file_id,
    file_path,
    first_value(file_id) OVER (PARTITION BY content ORDER BY landed_at, file_id) AS original_id,
    octet_length(content) AS size_bytes
FROM landing_files
WHERE file_id IN (SELECT file_id FROM landing_file_selection WHERE selected)
QUALIFY file_id <> original_id
