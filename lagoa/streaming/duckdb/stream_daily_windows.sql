-- uses: feed_lines
SELECT
    sent_at::DATE AS sent_day,
    regiao,
    count(*) AS line_count,
    sum(acessos)::BIGINT AS total_acessos,
    count(*) FILTER (received_at > sent_at + INTERVAL 24 HOUR) AS late_lines
FROM feed_lines
GROUP BY ALL
