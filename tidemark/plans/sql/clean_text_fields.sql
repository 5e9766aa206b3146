-- Display title, overview and release date text.
WITH cleaned AS (
    SELECT id, regexp_replace(COALESCE(NULLIF(title, ''), NULLIF(original_title, ''), ''), '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS title,
           regexp_replace(COALESCE(overview, ''), '^[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS overview,
           COALESCE(release_date, '') AS release_date
    FROM movies
)
SELECT * FROM cleaned
