-- uses: typed_rows
SELECT uf, * EXCLUDE (uf, line_id, delivery_id, sent_at, received_at)
FROM typed_rows
WHERE line_id IS NULL
