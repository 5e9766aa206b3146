-- Per run: staged rows, keys, inserts and changes, by brute-force replay of the run order.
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
per AS (
    SELECT c.symbol, c.date, c.run_id, r.run_ts, COUNT(*) AS n_rows,
           arg_max(struct_pack(o := c.open, h := c.high, l := c.low, c := c.close, v := c.volume,
                               a := c.adj_close),
                   struct_pack(f := c.fetched_at, r := c.run_id, b := c.bar_date)) AS best,
           max(struct_pack(f := c.fetched_at, r := c.run_id, b := c.bar_date)) AS best_order
    FROM clean c JOIN runs r USING (run_id)
    GROUP BY c.symbol, c.date, c.run_id, r.run_ts
),
states AS (
    SELECT p.symbol, p.date, p.run_id, p.n_rows,
           (SELECT arg_max(q.best, q.best_order) FROM per q
            WHERE q.symbol = p.symbol AND q.date IS NOT DISTINCT FROM p.date
              AND (q.run_ts < p.run_ts OR (q.run_ts = p.run_ts AND q.run_id <= p.run_id))) AS after,
           (SELECT arg_max(q.best, q.best_order) FROM per q
            WHERE q.symbol = p.symbol AND q.date IS NOT DISTINCT FROM p.date
              AND (q.run_ts < p.run_ts OR (q.run_ts = p.run_ts AND q.run_id < p.run_id))) AS before
    FROM per p
)
SELECT r.run_id,
       CAST(COALESCE(SUM(s.n_rows), 0) AS BIGINT) AS staged_rows,
       COUNT(s.symbol) AS batch_keys,
       COUNT(s.symbol) FILTER (WHERE s.before IS NULL) AS inserted_keys,
       COUNT(s.symbol) FILTER (WHERE s.before IS NOT NULL) AS existing_keys,
       COUNT(s.symbol) FILTER (WHERE s.before IS NOT NULL AND (TRY_CAST(after.o AS DECIMAL(18,6)) IS DISTINCT FROM TRY_CAST(before.o AS DECIMAL(18,6)) OR TRY_CAST(after.h AS DECIMAL(18,6)) IS DISTINCT FROM TRY_CAST(before.h AS DECIMAL(18,6)) OR TRY_CAST(after.l AS DECIMAL(18,6)) IS DISTINCT FROM TRY_CAST(before.l AS DECIMAL(18,6)) OR TRY_CAST(after.c AS DECIMAL(18,6)) IS DISTINCT FROM TRY_CAST(before.c AS DECIMAL(18,6)) OR TRY_CAST(after.v AS DECIMAL(38,0)) IS DISTINCT FROM TRY_CAST(before.v AS DECIMAL(38,0)) OR TRY_CAST(after.a AS DECIMAL(18,6)) IS DISTINCT FROM TRY_CAST(before.a AS DECIMAL(18,6)))) AS changed_keys
FROM runs r LEFT JOIN states s USING (run_id)
GROUP BY r.run_id
