-- One-row report on cohort counts, sizes and unassigned animals.
WITH sizes AS (
    SELECT contemporary_group, count(*) AS n FROM anchored_cohorts GROUP BY contemporary_group
)
SELECT
    count(*) FILTER (WHERE contemporary_group IS NOT NULL) AS cohorts,
    min(n) FILTER (WHERE contemporary_group IS NOT NULL) AS min_size,
    max(n) FILTER (WHERE contemporary_group IS NOT NULL) AS max_size,
    avg(n) FILTER (WHERE contemporary_group IS NOT NULL) AS avg_size,
    count(*) FILTER (WHERE contemporary_group IS NOT NULL AND n < 3) AS small_cohorts,
    count(*) FILTER (WHERE contemporary_group IS NOT NULL AND n > 50) AS large_cohorts,
    coalesce(sum(n) FILTER (WHERE contemporary_group IS NULL), 0) AS unassigned
FROM sizes
