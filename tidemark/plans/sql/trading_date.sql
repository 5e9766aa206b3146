-- Distinct vendor date texts with their local trading date.
SELECT DISTINCT bar_date, CASE WHEN regexp_full_match(substr(bar_date, 1, 10), '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(try_strptime(substr(bar_date, 1, 10), '%Y-%m-%d') AS DATE) END AS date FROM vendor_bars
