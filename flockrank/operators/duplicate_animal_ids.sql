-- Tags on two or more lines: lines, extra lines, files and disagreement on sex or birth date.
SELECT animal_id, count(*) AS lines, count(*) - 1 AS extra, count(DISTINCT file_id) AS files,
       count(DISTINCT coalesce('v' || sex, 'null') || '|' || coalesce(CAST(birth_date AS VARCHAR), 'null')) > 1 AS conflicting
FROM coerce_to_schema
WHERE animal_id IS NOT NULL
GROUP BY animal_id
HAVING count(*) >= 2
