-- Payloads without a usable daily series.
SELECT * FROM (
    SELECT payload_id, symbol, http_status,
           CASE WHEN body IS NULL OR regexp_full_match(body, '[\s\x{0b}\x{85}\x{a0}]*') THEN 'empty'
                WHEN NOT json_valid(body) OR json_type(body) <> 'OBJECT' THEN 'unparseable'
                WHEN json_type(json_extract(body, '$."Time Series (Daily)"')) IS DISTINCT FROM 'OBJECT'
                     OR len(json_keys(json_extract(body, '$."Time Series (Daily)"'))) = 0 THEN 'no_series'
           END AS reason,
           CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN
                COALESCE(json_extract_string(body, '$."Error Message"'), json_extract_string(body, '$."Note"'),
                         json_extract_string(body, '$."Information"')) END AS message
    FROM quote_payloads) e
WHERE reason IS NOT NULL
