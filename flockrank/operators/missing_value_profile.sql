-- Null count and share of lines per typed column (share rounded half to even).
WITH text AS (
    SELECT CAST(COLUMNS(*) AS VARCHAR) FROM coerce_to_schema
),
long AS (
    SELECT * FROM text UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
)
SELECT column_name,
       count(*) FILTER (WHERE v IS NULL) AS missing,
       round_even(100.0 * count(*) FILTER (WHERE v IS NULL) / count(*), 2) AS missing_pct
FROM long
GROUP BY column_name
