-- Row count of every raw input table.
SELECT 'vendor_bars' AS table_name, COUNT(*) AS row_count FROM vendor_bars
UNION ALL SELECT 'quote_payloads' AS table_name, COUNT(*) AS row_count FROM quote_payloads
UNION ALL SELECT 'ticker_histories' AS table_name, COUNT(*) AS row_count FROM ticker_histories
UNION ALL SELECT 'watchlists' AS table_name, COUNT(*) AS row_count FROM watchlists
UNION ALL SELECT 'user_session_channel' AS table_name, COUNT(*) AS row_count FROM user_session_channel
UNION ALL SELECT 'session_timestamp' AS table_name, COUNT(*) AS row_count FROM session_timestamp
UNION ALL SELECT 'movies' AS table_name, COUNT(*) AS row_count FROM movies
UNION ALL SELECT 'vector_upserts' AS table_name, COUNT(*) AS row_count FROM vector_upserts
UNION ALL SELECT 'search_requests' AS table_name, COUNT(*) AS row_count FROM search_requests
