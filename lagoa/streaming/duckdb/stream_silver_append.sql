-- uses: feed_lines
SELECT * FROM feed_lines
