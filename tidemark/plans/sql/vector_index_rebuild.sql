-- Newest accepted write per vector id.
WITH idx AS (
    SELECT vector_id, "values", metadata, upserted_at FROM vector_upserts
    WHERE "values" IS NOT NULL AND len("values") = 384
    QUALIFY row_number() OVER (PARTITION BY vector_id ORDER BY upserted_at DESC) = 1
)
SELECT * FROM idx
