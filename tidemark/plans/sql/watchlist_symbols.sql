-- Distinct symbols of each watchlist with their first position.
WITH pieces AS (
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
)
SELECT * FROM ws
