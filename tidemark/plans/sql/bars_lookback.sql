-- Stored bars inside each watchlist's look-back window.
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
pieces AS (
    SELECT watchlist_id, regexp_replace(piece, '^[\s\x{0b}\x{85}\x{a0}]+|[\s\x{0b}\x{85}\x{a0}]+$', '', 'g') AS symbol, pos
    FROM (SELECT watchlist_id, unnest(string_split(symbols_csv, ',')) AS piece,
                 generate_subscripts(string_split(symbols_csv, ','), 1) AS pos
          FROM watchlists) x
),
ws AS (
    SELECT watchlist_id, symbol, CAST(MIN(k) AS INTEGER) AS position FROM (
        SELECT *, row_number() OVER (PARTITION BY watchlist_id ORDER BY pos) AS k
        FROM pieces WHERE symbol <> '') y
    GROUP BY watchlist_id, symbol
),
spans AS (
    SELECT ws.watchlist_id, ws.symbol, l.as_of, COALESCE(l.lookback_days, 180) AS days
    FROM ws JOIN watchlists l USING (watchlist_id)
)
SELECT s.watchlist_id, r.symbol, r.date, r.open, r.high, r.low, r.close, r.adj_close, r.volume
FROM spans s JOIN raw r ON r.symbol = s.symbol
WHERE r.date > s.as_of - s.days AND r.date <= s.as_of
