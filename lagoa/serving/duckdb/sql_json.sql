WITH members AS (
    SELECT
        event_type,
        CASE WHEN json_valid(props) THEN
            TRY_CAST(regexp_extract(json_extract(props, '$.k')::VARCHAR, '^-?\d+$') AS BIGINT)
        END AS k
    FROM events
)
SELECT
    event_type,
    count(*) AS row_count,
    count(k) AS with_k,
    min(k) AS min_k,
    max(k) AS max_k,
    avg(k) AS mean_k
FROM members
GROUP BY event_type
