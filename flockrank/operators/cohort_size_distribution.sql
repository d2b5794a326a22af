-- Number of contemporary groups of each size.
SELECT animals AS cohort_size, count(*) AS cohorts FROM cohort_statistics GROUP BY animals
