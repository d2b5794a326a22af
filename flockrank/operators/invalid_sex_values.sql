-- Sex values outside Ewe, Ram and Wether (null included) with their line counts.
SELECT sex, count(*) AS lines FROM coerce_to_schema
WHERE sex IS NULL OR sex NOT IN ('Ewe', 'Ram', 'Wether')
GROUP BY sex
