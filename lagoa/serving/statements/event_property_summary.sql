-- The whole-number member k of each event's JSON properties, summarised by event type.
-- Spark's JSON functions ignore what follows a document. So the document is read as the first of
-- a pair, whose second half, a seal, is found in its place only if nothing is broken or left over.
WITH parsed AS (
    SELECT
        event_type,
        xxhash64(props) AS seal,
        from_json(
            concat('{"pair":[', props, ',{"k":', xxhash64(props), '}]}'),
            'pair ARRAY<STRUCT<k: BIGINT>>, _broken STRING',
            map(
                'allowSingleQuotes', 'false',
                'allowNonNumericNumbers', 'false',
                'columnNameOfCorruptRecord', '_broken'
            )
        ) AS document
    FROM events
),
members AS (
    SELECT
        event_type,
        CASE
            WHEN document._broken IS NULL AND get(document.pair, 1).k = seal THEN document.pair[0].k
        END AS k
    FROM parsed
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
