-- Display lines of the top five matches.
WITH idx AS (
    SELECT vector_id, "values", metadata, upserted_at FROM vector_upserts
    WHERE "values" IS NOT NULL AND len("values") = 384
    QUALIFY row_number() OVER (PARTITION BY vector_id ORDER BY upserted_at DESC) = 1
),
topk AS (
    SELECT request_id, CAST(row_number() OVER (PARTITION BY request_id ORDER BY score DESC, vector_id) AS INTEGER) AS rank,
           vector_id, score, title
    FROM (SELECT q.request_id, i.vector_id,
                 list_dot_product(CAST(q.query_vector AS DOUBLE[]), CAST(i."values" AS DOUBLE[])) AS score,
                 COALESCE(i.metadata.title, '') AS title
          FROM search_requests q, idx i
          WHERE q.query_vector IS NOT NULL AND len(q.query_vector) = 384) s
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY score DESC, vector_id) <= 5
)
SELECT request_id, rank, vector_id, round(score, 4) AS score_4, substr(title, 1, 70) AS title_70,
       'ID: ' || vector_id || ', Score: ' || printf('%.4f', round(score, 4)) || ', Title: ' || substr(title, 1, 70) || '...' AS line
FROM topk
