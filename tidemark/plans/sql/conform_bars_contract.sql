-- Clean rows breaking each rule of the raw table contract.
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
flags AS (
    SELECT COUNT(*) FILTER (WHERE symbol IS NULL) AS symbol_not_null,
           COUNT(*) FILTER (WHERE length(symbol) > 16) AS symbol_max_16,
           COUNT(*) FILTER (WHERE date IS NULL) AS date_not_null,
           COUNT(*) FILTER (WHERE abs(open) >= 1e12 OR abs(high) >= 1e12 OR abs(low) >= 1e12
                            OR abs(close) >= 1e12 OR abs(adj_close) >= 1e12) AS price_range,
           COUNT(*) FILTER (WHERE round(open, 6) <> open OR round(high, 6) <> high OR round(low, 6) <> low
                            OR round(close, 6) <> close OR round(adj_close, 6) <> adj_close) AS price_precision,
           COUNT(*) FILTER (WHERE volume <> floor(volume)) AS volume_integral
    FROM clean
)
SELECT 'symbol_not_null' AS rule, 'reject' AS action, symbol_not_null AS rows_affected FROM flags
UNION ALL SELECT 'symbol_max_16', 'reject', symbol_max_16 FROM flags
UNION ALL SELECT 'date_not_null', 'reject', date_not_null FROM flags
UNION ALL SELECT 'price_range', 'reject', price_range FROM flags
UNION ALL SELECT 'price_precision', 'round', price_precision FROM flags
UNION ALL SELECT 'volume_integral', 'round', volume_integral FROM flags
