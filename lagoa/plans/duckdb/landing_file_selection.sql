SELECT
    file_id,
    string_split(file_path, '/')[-1] AS file_name,
    starts_with(file_name, 'Acessos_Banda_Larga_Fixa_')
        AND ends_with(lower(file_name), '.csv')
        AND NOT regexp_matches(lower(file_name), '_colunas|total') AS selected
FROM landing_files
