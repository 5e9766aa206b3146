-- Vendor rows dropped by cleaning, with the first rule broken.
WITH nn AS (
    SELECT symbol, bar_date, run_id, fetched_at,
           CASE WHEN lower(CAST(open AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE open END AS open,
           CASE WHEN lower(CAST(high AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE high END AS high,
           CASE WHEN lower(CAST(low AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE low END AS low,
           CASE WHEN lower(CAST(close AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE close END AS close,
           CASE WHEN lower(CAST(adj_close AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE adj_close END AS adj_close,
           CASE WHEN lower(CAST(volume AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE volume END AS volume
    FROM vendor_bars
)
SELECT * FROM (
    SELECT symbol, bar_date, run_id, fetched_at,
           CASE WHEN close IS NULL THEN 'close_missing'
                WHEN high IS NULL OR low IS NULL THEN 'high_low_missing'
                WHEN high < low THEN 'high_below_low'
                WHEN volume IS NULL THEN 'volume_missing'
                WHEN volume < 0 THEN 'volume_negative' END AS reason
    FROM nn) r
WHERE reason IS NOT NULL
