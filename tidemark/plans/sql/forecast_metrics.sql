-- Hold-out evaluation of the drift model.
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
numbered AS (
    SELECT symbol, date, close,
           row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS from_end,
           COUNT(*) OVER (PARTITION BY symbol) AS n_all
    FROM prices WHERE close IS NOT NULL
),
train AS (SELECT * FROM numbered WHERE n_all >= 10 AND from_end > 7),
tfit AS (
    SELECT symbol, COUNT(*) AS n_points, arg_max(close, date) AS last_close,
           (arg_max(close, date) - arg_min(close, date)) / (COUNT(*) - 1) AS drift,
           stddev_samp(diff) AS sigma
    FROM (SELECT symbol, date, close, close - lag(close) OVER (PARTITION BY symbol ORDER BY date) AS diff
          FROM train) d
    GROUP BY symbol
),
pairs AS (
    SELECT n.symbol, 8 - n.from_end AS h, n.close AS actual, f.last_close + (8 - n.from_end) * f.drift AS fc,
           1.959963984540054 * f.sigma * sqrt((8 - n.from_end) * (1.0 + (8 - n.from_end) / (f.n_points - 1))) AS half
    FROM numbered n JOIN tfit f USING (symbol)
    WHERE n.n_all >= 10 AND n.from_end <= 7
)
SELECT symbol, COUNT(*) AS n_test, AVG(abs(actual - fc)) AS mae, AVG((actual - fc) * (actual - fc)) AS mse,
       AVG(CASE WHEN actual <> 0 THEN abs(actual - fc) / abs(actual) END) AS mape,
       AVG(CASE WHEN abs(actual) + abs(fc) <> 0 THEN 2 * abs(actual - fc) / (abs(actual) + abs(fc)) END) AS smape,
       AVG(CASE WHEN actual >= fc - half AND actual <= fc + half THEN 1.0 ELSE 0.0 END) AS coverage
FROM pairs GROUP BY symbol
