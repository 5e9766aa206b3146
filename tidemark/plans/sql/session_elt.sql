-- Audit of the session summary candidate.
WITH summary AS (
    SELECT c.user_id, c.session_id, c.channel, t.ts
    FROM user_session_channel c JOIN session_timestamp t ON c.session_id = t.session_id
),
top AS (
    SELECT session_id, cnt FROM (
        SELECT session_id, COUNT(*) AS cnt FROM summary GROUP BY session_id
        UNION ALL SELECT NULL, 0 WHERE NOT EXISTS (SELECT 1 FROM summary)) g
    ORDER BY cnt DESC, session_id ASC NULLS FIRST LIMIT 1
),
dup AS (
    SELECT COUNT(*) FILTER (WHERE cnt > 1) AS duplicate_keys,
           CAST(COALESCE(SUM(cnt) FILTER (WHERE cnt > 1), 0) AS BIGINT) AS duplicated_rows
    FROM (SELECT session_id, COUNT(*) AS cnt FROM summary GROUP BY session_id) g
)
SELECT (SELECT COUNT(*) FROM summary) AS candidate_rows, top.session_id AS top_session_id,
       top.cnt AS top_count, dup.duplicate_keys AS duplicate_ids, dup.duplicate_keys = 0 AS published
FROM top, dup
