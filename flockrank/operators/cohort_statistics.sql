-- Size and birth-date span of every contemporary group.
SELECT contemporary_group, any_value(mgmt_group) AS mgmt_group, min(cohort_anchor) AS cohort_anchor,
       count(*) AS animals, min(birth_date) AS first_birth, max(birth_date) AS last_birth
FROM anchored_cohorts
WHERE contemporary_group IS NOT NULL
GROUP BY contemporary_group
