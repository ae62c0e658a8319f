-- Seeded hash batches of about 100 rows.
WITH n AS (SELECT CAST(ceil(count(*) / 100.0) AS BIGINT) AS b FROM embeddings)
SELECT vec_id, CAST((('0x' || substr(md5('43:' || CAST(vec_id AS VARCHAR)), 1, 8))::BIGINT) % n.b AS INTEGER) AS batch FROM embeddings, n
