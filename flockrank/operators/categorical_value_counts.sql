-- Line counts of each non-null value of sex, mgmt_group and cull_reason.
SELECT 'sex' AS column_name, sex AS value, count(*) AS lines FROM coerce_to_schema WHERE sex IS NOT NULL GROUP BY sex
UNION ALL
SELECT 'mgmt_group', mgmt_group, count(*) FROM coerce_to_schema WHERE mgmt_group IS NOT NULL GROUP BY mgmt_group
UNION ALL
SELECT 'cull_reason', cull_reason, count(*) FROM coerce_to_schema WHERE cull_reason IS NOT NULL GROUP BY cull_reason
