-- Vector writes the table rebuild rejects, per reason.
SELECT reason, COUNT(*) AS "rows" FROM (
    SELECT CASE WHEN "values" IS NULL THEN 'null_values'
                WHEN len("values") <> 384 THEN 'wrong_dimension' END AS reason
    FROM vector_upserts) r
WHERE reason IS NOT NULL GROUP BY reason
