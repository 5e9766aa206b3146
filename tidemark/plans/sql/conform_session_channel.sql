-- Rows breaking each rule of the session channel contract.
SELECT rule, violations, violations = 0 AS passed FROM (
    SELECT 'user_id_not_null' AS rule, COUNT(*) FILTER (WHERE user_id IS NULL) AS violations FROM user_session_channel
    UNION ALL SELECT 'session_id_not_null', COUNT(*) FILTER (WHERE session_id IS NULL) FROM user_session_channel
    UNION ALL SELECT 'session_id_max_32', COUNT(*) FILTER (WHERE length(session_id) > 32) FROM user_session_channel
    UNION ALL SELECT 'channel_max_32', COUNT(*) FILTER (WHERE length(channel) > 32) FROM user_session_channel) r
