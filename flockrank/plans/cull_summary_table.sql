-- Total recommended culls and culls per reason.
SELECT 'total' AS item, count(*) AS animals FROM selection_scored WHERE cull_recommended
UNION ALL
SELECT reason, count(*) FROM (SELECT unnest(reasons) AS reason FROM selection_scored) GROUP BY reason
