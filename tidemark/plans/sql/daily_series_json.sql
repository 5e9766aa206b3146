-- One text row per date of each payload's daily series.
WITH series AS (
    SELECT payload_id, symbol, requested_at, http_status,
           json_extract(body, '$."Time Series (Daily)"') AS ts
    FROM quote_payloads
    WHERE json_valid(body) AND json_type(body) = 'OBJECT'
),
expl AS (
    SELECT payload_id, symbol, requested_at, date_text,
           json_extract(ts, '$."' || date_text || '"') AS f
    FROM (SELECT *, unnest(json_keys(ts)) AS date_text FROM series WHERE json_type(ts) = 'OBJECT') x
),
texts AS (
    SELECT payload_id, symbol, requested_at, date_text,
           f ->> '$."1. open"' AS open_text, f ->> '$."2. high"' AS high_text,
           f ->> '$."3. low"' AS low_text, f ->> '$."4. close"' AS close_text,
           f ->> '$."5. volume"' AS volume_text
    FROM expl
)
SELECT payload_id, symbol, date_text, open_text, high_text, low_text, close_text, volume_text FROM texts
