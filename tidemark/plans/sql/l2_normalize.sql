-- Unit-length vectors and their norms.
WITH idx AS (
    SELECT vector_id, "values", metadata, upserted_at FROM vector_upserts
    WHERE "values" IS NOT NULL AND len("values") = 384
    QUALIFY row_number() OVER (PARTITION BY vector_id ORDER BY upserted_at DESC) = 1
)
SELECT vector_id, norm,
       list_transform("values", lambda x: CAST(CASE WHEN norm > 0 THEN CAST(x AS DOUBLE) / norm ELSE 0.0 END AS FLOAT)) AS "values"
FROM (SELECT *, sqrt(list_sum(list_transform("values", lambda x: CAST(x AS DOUBLE) * CAST(x AS DOUBLE)))) AS norm FROM idx) n
