-- History and drift forecasts stacked.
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
),
fit AS (
    SELECT symbol, COUNT(*) AS n_points, MAX(date) AS last_date, arg_max(close, date) AS last_close,
           (arg_max(close, date) - arg_min(close, date)) / (COUNT(*) - 1) AS drift,
           stddev_samp(diff) AS sigma
    FROM (SELECT symbol, date, close, close - lag(close) OVER (PARTITION BY symbol ORDER BY date) AS diff
          FROM prices WHERE close IS NOT NULL) d
    GROUP BY symbol HAVING COUNT(*) >= 3
),
steps AS (
    SELECT f.*, d AS ts, row_number() OVER (PARTITION BY f.symbol ORDER BY d) AS h
    FROM fit f, LATERAL (SELECT CAST(f.last_date + CAST(i AS INTEGER) AS DATE) AS d FROM range(1, 15) t(i)) g
    WHERE dayofweek(d) NOT IN (0, 6)
    QUALIFY row_number() OVER (PARTITION BY f.symbol ORDER BY d) <= 7
),
fc AS (
SELECT symbol AS series, ts, last_close + h * drift AS forecast,
       last_close + h * drift - 1.959963984540054 * sigma * sqrt(h * (1.0 + h / (n_points - 1))) AS lower_bound,
       last_close + h * drift + 1.959963984540054 * sigma * sqrt(h * (1.0 + h / (n_points - 1))) AS upper_bound
FROM steps
)
SELECT symbol, date, close AS actual, CAST(NULL AS DOUBLE) AS forecast,
       CAST(NULL AS DOUBLE) AS lower_bound, CAST(NULL AS DOUBLE) AS upper_bound FROM prices
UNION ALL
SELECT replace(series, '"', ''), ts, NULL, forecast, lower_bound, upper_bound FROM fc
