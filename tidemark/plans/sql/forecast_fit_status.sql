-- Fit status per symbol.
WITH newest AS (
    SELECT * FROM ticker_histories
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY requested_at DESC, history_id DESC) = 1
),
flat AS (
    SELECT history_id, CAST(pos AS INTEGER) AS position, symbol, requested_at,
           CASE WHEN regexp_full_match(substr(b.ts, 1, 10), '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(try_strptime(substr(b.ts, 1, 10), '%Y-%m-%d') AS DATE) END AS date,
           b.open, b.high, b.low, b.close, b.volume, b.dividends, b.stock_splits
    FROM (SELECT history_id, symbol, requested_at, unnest(bars) AS b,
                 generate_subscripts(bars, 1) AS pos FROM newest) x
),
prices AS (
    SELECT symbol, date, open, high, low, close, volume FROM flat
    QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY position DESC) = 1
)
SELECT symbol, COUNT(close) AS n_points,
       CASE WHEN COUNT(close) >= 3 THEN 'fitted' ELSE 'skipped' END AS status,
       CASE WHEN COUNT(close) < 3 THEN 'too_few_points' END AS reason
FROM prices GROUP BY symbol
