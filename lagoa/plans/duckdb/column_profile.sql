WITH counted AS (
    SELECT column_name, value, count(*) AS n
    FROM acessos_bronze
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
    UNION ALL
    SELECT column_name, NULL, 0 FROM (DESCRIBE acessos_bronze)
)
SELECT
    column_name,
    sum(if(value IS NULL, n, 0))::BIGINT AS null_rows,
    sum(if(trim(value, ' ') = '', n, 0))::BIGINT AS blank_rows,
    count(value) AS distinct_values,
    min(length(value))::INT AS min_length,
    max(length(value))::INT AS max_length,
    first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
    max(if(value IS NULL, 0, n)) AS top_rows
FROM counted
GROUP BY column_name
