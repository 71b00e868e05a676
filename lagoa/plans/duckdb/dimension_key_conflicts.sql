-- uses: group_keys
SELECT dimension, key_value, dimension_rows, count(*) AS fact_groups
FROM group_keys
WHERE dimension_rows > 1
GROUP BY ALL
