-- Session ids occurring more than once in the summary.
WITH summary AS (
    SELECT c.user_id, c.session_id, c.channel, t.ts
    FROM user_session_channel c JOIN session_timestamp t ON c.session_id = t.session_id
),
dup AS (
    SELECT COUNT(*) FILTER (WHERE cnt > 1) AS duplicate_keys,
           CAST(COALESCE(SUM(cnt) FILTER (WHERE cnt > 1), 0) AS BIGINT) AS duplicated_rows
    FROM (SELECT session_id, COUNT(*) AS cnt FROM summary GROUP BY session_id) g
)
SELECT *, duplicate_keys = 0 AS passed FROM dup
