-- Market table after every payload has arrived.
WITH series AS (
    SELECT payload_id, symbol, requested_at, http_status,
           json_extract(body, '$."Time Series (Daily)"') AS ts
    FROM quote_payloads
    WHERE json_valid(body) AND json_type(body) = 'OBJECT'
),
newest AS (
    SELECT * FROM series
    WHERE json_type(ts) = 'OBJECT' AND len(json_keys(ts)) > 0
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY requested_at DESC, payload_id DESC) = 1
),
expl AS (
    SELECT payload_id, symbol, requested_at, date_text,
           json_extract(ts, '$."' || date_text || '"') AS f
    FROM (SELECT *, unnest(json_keys(ts)) AS date_text FROM newest WHERE json_type(ts) = 'OBJECT') x
),
texts AS (
    SELECT payload_id, symbol, requested_at, date_text,
           f ->> '$."1. open"' AS open_text, f ->> '$."2. high"' AS high_text,
           f ->> '$."3. low"' AS low_text, f ->> '$."4. close"' AS close_text,
           f ->> '$."5. volume"' AS volume_text
    FROM expl
),
typed AS (
    SELECT payload_id, date_text, symbol, requested_at, CASE WHEN regexp_full_match(date_text, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(try_strptime(date_text, '%Y-%m-%d') AS DATE) END AS date,
           CASE WHEN regexp_full_match(regexp_replace(open_text, '^[\s\x{0b}\x{85}\x{a0}]+|[\s\x{0b}\x{85}\x{a0}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(regexp_replace(open_text, '^[\s\x{0b}\x{85}\x{a0}]+|[\s\x{0b}\x{85}\x{a0}]+$', '', 'g') AS DOUBLE) END AS open, CASE WHEN regexp_full_match(regexp_replace(high_text, '^[\s\x{0b}\x{85}\x{a0}]+|[\s\x{0b}\x{85}\x{a0}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(regexp_replace(high_text, '^[\s\x{0b}\x{85}\x{a0}]+|[\s\x{0b}\x{85}\x{a0}]+$', '', 'g') AS DOUBLE) END AS high, CASE WHEN regexp_full_match(regexp_replace(low_text, '^[\s\x{0b}\x{85}\x{a0}]+|[\s\x{0b}\x{85}\x{a0}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(regexp_replace(low_text, '^[\s\x{0b}\x{85}\x{a0}]+|[\s\x{0b}\x{85}\x{a0}]+$', '', 'g') AS DOUBLE) END AS low,
           CASE WHEN regexp_full_match(regexp_replace(close_text, '^[\s\x{0b}\x{85}\x{a0}]+|[\s\x{0b}\x{85}\x{a0}]+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(regexp_replace(close_text, '^[\s\x{0b}\x{85}\x{a0}]+|[\s\x{0b}\x{85}\x{a0}]+$', '', 'g') AS DOUBLE) END AS close, CASE WHEN regexp_full_match(regexp_replace(volume_text, '^[\s\x{0b}\x{85}\x{a0}]+|[\s\x{0b}\x{85}\x{a0}]+$', '', 'g'), '[+-]?\d+') THEN TRY_CAST(regexp_replace(volume_text, '^[\s\x{0b}\x{85}\x{a0}]+|[\s\x{0b}\x{85}\x{a0}]+$', '', 'g') AS DECIMAL(38,0)) END AS volume
    FROM texts
),
typed_ok AS (
    SELECT *, date IS NOT NULL AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL
              AND close IS NOT NULL AND volume IS NOT NULL AS parse_ok
    FROM typed
),
kept AS (
    SELECT * FROM typed_ok
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY date_text DESC) <= 90
),
market AS (
    SELECT symbol, date, open, high, low, close, volume FROM kept
    WHERE symbol IN (SELECT symbol FROM kept GROUP BY symbol HAVING bool_and(parse_ok))
)
SELECT * FROM market
