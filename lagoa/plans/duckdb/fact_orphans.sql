-- uses: group_keys
SELECT
    dimension,
    key_value,
    count(*) AS fact_groups,
    sum(silver_rows)::BIGINT AS silver_rows,
    coalesce(sum(total_acessos), 0)::BIGINT AS lost_acessos
FROM group_keys
WHERE dimension_rows = 0
GROUP BY dimension, key_value
