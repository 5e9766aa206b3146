-- Sessions joined to their start times.
WITH summary AS (
    SELECT c.user_id, c.session_id, c.channel, t.ts
    FROM user_session_channel c JOIN session_timestamp t ON c.session_id = t.session_id
)
SELECT * FROM summary
