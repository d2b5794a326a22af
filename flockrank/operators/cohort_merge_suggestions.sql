-- For management groups with two or more groups under 5 animals: the two
-- lowest-numbered of them.
WITH small AS (
    SELECT mgmt_group, contemporary_group, animals,
           row_number() OVER (PARTITION BY mgmt_group
                              ORDER BY CAST(regexp_extract(contemporary_group, '_G([0-9]+)$', 1) AS INTEGER)) AS k,
           count(*) OVER (PARTITION BY mgmt_group) AS n_small
    FROM cohort_statistics WHERE animals < 5
)
SELECT a.mgmt_group, a.contemporary_group AS cohort_a, b.contemporary_group AS cohort_b,
       a.animals + b.animals AS combined_size
FROM small a JOIN small b ON a.mgmt_group = b.mgmt_group AND a.k = 1 AND b.k = 2
