-- Most frequent session id in the summary.
WITH summary AS (
    SELECT c.user_id, c.session_id, c.channel, t.ts
    FROM user_session_channel c JOIN session_timestamp t ON c.session_id = t.session_id
),
top AS (
    SELECT session_id, cnt FROM (
        SELECT session_id, COUNT(*) AS cnt FROM summary GROUP BY session_id
        UNION ALL SELECT NULL, 0 WHERE NOT EXISTS (SELECT 1 FROM summary)) g
    ORDER BY cnt DESC, session_id ASC NULLS FIRST LIMIT 1
)
SELECT session_id, cnt, cnt <= 1 AS passed FROM top
