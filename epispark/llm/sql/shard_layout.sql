WITH sized AS (
    SELECT doc_id, coalesce(strlen(text), 0) + 1 AS size FROM documents
),
placed AS (
    SELECT *, ((2 * sum(size) OVER in_order - size) * 16 // (2 * sum(size) OVER ()))::INT AS shard
    FROM sized
    WINDOW in_order AS (ORDER BY doc_id ROWS UNBOUNDED PRECEDING)
)
SELECT *, row_number() OVER in_shard - 1 AS slot, (sum(size) OVER in_shard - size)::BIGINT AS byte_offset
FROM placed
WINDOW in_shard AS (PARTITION BY shard ORDER BY doc_id ROWS UNBOUNDED PRECEDING)
