-- One row per history and bar.
WITH flat AS (
    SELECT history_id, CAST(pos AS INTEGER) AS position, symbol, requested_at,
           CASE WHEN regexp_full_match(substr(b.ts, 1, 10), '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(try_strptime(substr(b.ts, 1, 10), '%Y-%m-%d') AS DATE) END AS date,
           b.open, b.high, b.low, b.close, b.volume, b.dividends, b.stock_splits
    FROM (SELECT history_id, symbol, requested_at, unnest(bars) AS b,
                 generate_subscripts(bars, 1) AS pos FROM ticker_histories) x
)
SELECT * FROM flat
