-- Per symbol revision counts from the history.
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
runs AS (SELECT run_id, MAX(fetched_at) AS run_ts FROM vendor_bars GROUP BY run_id),
points AS (
    SELECT c.symbol, c.date, r.run_ts, c.fetched_at, c.run_id, c.bar_date,
           c.open, c.high, c.low, c.close, c.adj_close, c.volume
    FROM clean c JOIN runs r USING (run_id)
),
state AS (
    SELECT t.symbol, t.date, t.run_ts,
           (SELECT arg_max(struct_pack(open := p.open, high := p.high, low := p.low, close := p.close,
                                       volume := p.volume),
                           struct_pack(f := p.fetched_at, r := p.run_id, b := p.bar_date))
            FROM points p WHERE p.symbol = t.symbol AND p.date = t.date AND p.run_ts <= t.run_ts) AS s
    FROM (SELECT DISTINCT symbol, date, run_ts FROM points) t
),
stored AS (
    SELECT symbol, date, run_ts,
           TRY_CAST(s.open AS DECIMAL(18,6)) AS open, TRY_CAST(s.high AS DECIMAL(18,6)) AS high,
           TRY_CAST(s.low AS DECIMAL(18,6)) AS low, TRY_CAST(s.close AS DECIMAL(18,6)) AS close,
           TRY_CAST(s.volume AS DECIMAL(38,0)) AS volume
    FROM state
),
flagged AS (
    SELECT *, lag(run_ts) OVER w IS NULL
              OR open IS DISTINCT FROM lag(open) OVER w OR high IS DISTINCT FROM lag(high) OVER w
              OR low IS DISTINCT FROM lag(low) OVER w OR close IS DISTINCT FROM lag(close) OVER w
              OR volume IS DISTINCT FROM lag(volume) OVER w AS opens
    FROM stored
    WINDOW w AS (PARTITION BY symbol, date ORDER BY run_ts)
),
hist AS (
    SELECT symbol || '-' || strftime(date, '%Y-%m-%d') AS symbol_date_key, symbol, date,
           open, high, low, close, volume, run_ts AS valid_from,
           lead(run_ts) OVER (PARTITION BY symbol, date ORDER BY run_ts) AS valid_to
    FROM flagged WHERE opens
)
SELECT symbol, COUNT(DISTINCT date) AS bars,
       COUNT(DISTINCT date) FILTER (WHERE vno > 1) AS revised_bars,
       COUNT(*) AS versions, MAX(valid_from) FILTER (WHERE vno > 1) AS last_revision
FROM (SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY valid_from) AS vno FROM hist) h
GROUP BY symbol
