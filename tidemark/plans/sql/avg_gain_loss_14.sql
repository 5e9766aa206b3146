-- 14-row means of gain and loss.
WITH nn AS (
    SELECT symbol, bar_date, run_id, fetched_at,
           CASE WHEN lower(CAST(open AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE open END AS open,
           CASE WHEN lower(CAST(high AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE high END AS high,
           CASE WHEN lower(CAST(low AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE low END AS low,
           CASE WHEN lower(CAST(close AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE close END AS close,
           CASE WHEN lower(CAST(adj_close AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE adj_close END AS adj_close,
           CASE WHEN lower(CAST(volume AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE volume END AS volume
    FROM vendor_bars
),
clean AS (
    SELECT symbol, CASE WHEN regexp_full_match(substr(bar_date, 1, 10), '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(try_strptime(substr(bar_date, 1, 10), '%Y-%m-%d') AS DATE) END AS date,
           open, high, low, close, adj_close, volume, run_id, fetched_at, bar_date
    FROM nn
    WHERE close IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND low <= high
      AND volume IS NOT NULL AND volume >= 0
),
latest AS (
    SELECT * FROM clean
    QUALIFY row_number() OVER (PARTITION BY symbol, date
                               ORDER BY fetched_at DESC, run_id DESC, bar_date DESC) = 1
),
raw AS (
    SELECT symbol, date,
           TRY_CAST(open AS DECIMAL(18,6)) AS open, TRY_CAST(high AS DECIMAL(18,6)) AS high,
           TRY_CAST(low AS DECIMAL(18,6)) AS low, TRY_CAST(close AS DECIMAL(18,6)) AS close,
           TRY_CAST(volume AS DECIMAL(38,0)) AS volume, TRY_CAST(adj_close AS DECIMAL(18,6)) AS adj_close
    FROM latest
),
stg AS (
    SELECT symbol, date, open, high, low, close, volume FROM raw WHERE close IS NOT NULL
),
base AS (
    SELECT symbol, date, close,
           lag(close) OVER (PARTITION BY symbol ORDER BY date) AS prev_close,
           close - lag(close) OVER (PARTITION BY symbol ORDER BY date) AS price_change
    FROM stg
),
gl AS (
    SELECT *,
           CAST(CASE WHEN price_change > 0 THEN price_change ELSE 0 END AS DECIMAL(19,6)) AS gain,
           CAST(CASE WHEN price_change < 0 THEN -price_change ELSE 0 END AS DECIMAL(19,6)) AS loss
    FROM base
),
sums AS (
    SELECT *, SUM(gain) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS sg, SUM(loss) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS sl, COUNT(*) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS n14
    FROM gl
)
SELECT symbol, date, CAST(sg AS DOUBLE) / n14 AS avg_gain_14, CAST(sl AS DOUBLE) / n14 AS avg_loss_14
FROM sums
