-- Recommended culls carrying each reason.
SELECT reason, count(*) AS animals FROM (SELECT unnest(reasons) AS reason FROM selection_scored) GROUP BY reason
