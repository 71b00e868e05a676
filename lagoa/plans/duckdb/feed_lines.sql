-- uses: typed_rows
SELECT
    line_id, delivery_id, sent_at, received_at, uf,
    * EXCLUDE (line_id, delivery_id, sent_at, received_at, uf)
FROM typed_rows
WHERE line_id IS NOT NULL
