WITH laid_out AS (
    SELECT doc_id, size,
           sum(size) OVER (ORDER BY doc_id ROWS UNBOUNDED PRECEDING) - size AS bytes_before,
           sum(size) OVER () AS total
    FROM (SELECT doc_id, coalesce(strlen(text), 0) + 8 AS size FROM documents)
)
SELECT doc_id, size, shard, row_number() OVER (PARTITION BY shard ORDER BY doc_id) - 1 AS slot
FROM (SELECT *, ((2 * bytes_before + size) * 24 // (2 * total))::INTEGER AS shard FROM laid_out)
