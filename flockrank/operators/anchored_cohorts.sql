-- Contemporary groups by walking each management group's distinct birth dates
-- in order: a date joins the open cohort while it is at most 30 days after the
-- cohort's anchor, else it opens the next cohort anchored at itself.
WITH RECURSIVE d AS (
    SELECT mgmt_group, birth_date,
           row_number() OVER (PARTITION BY mgmt_group ORDER BY birth_date) AS i
    FROM (SELECT DISTINCT mgmt_group, birth_date FROM clean_animals
          WHERE mgmt_group IS NOT NULL AND birth_date IS NOT NULL)
),
walk AS (
    SELECT mgmt_group, birth_date, i, birth_date AS anchor, 1 AS cohort
    FROM d WHERE i = 1
    UNION ALL
    SELECT d.mgmt_group, d.birth_date, d.i,
           CASE WHEN d.birth_date - w.anchor <= 30 THEN w.anchor ELSE d.birth_date END,
           CASE WHEN d.birth_date - w.anchor <= 30 THEN w.cohort ELSE w.cohort + 1 END
    FROM walk w JOIN d ON d.mgmt_group = w.mgmt_group AND d.i = w.i + 1
)
SELECT c.animal_id, c.mgmt_group, c.birth_date,
       w.mgmt_group || '_G' || CAST(w.cohort AS VARCHAR) AS contemporary_group,
       w.anchor AS cohort_anchor
FROM clean_animals c
LEFT JOIN walk w ON c.mgmt_group = w.mgmt_group AND c.birth_date = w.birth_date
