-- Non-null values outside each numeric range rule.
SELECT * FROM (VALUES
    ('footrot_score', '0..5', (SELECT count(*) FROM coerce_to_schema WHERE footrot_score < 0 OR footrot_score > 5)),
    ('dag_score', '0..5', (SELECT count(*) FROM coerce_to_schema WHERE dag_score < 0 OR dag_score > 5)),
    ('temperament', '1..5', (SELECT count(*) FROM coerce_to_schema WHERE temperament < 1 OR temperament > 5)),
    ('preg_scan', '0..1', (SELECT count(*) FROM coerce_to_schema WHERE preg_scan < 0 OR preg_scan > 1)),
    ('wt_birth', '>= 0', (SELECT count(*) FROM coerce_to_schema WHERE wt_birth < 0)),
    ('wt_100d', '>= 0', (SELECT count(*) FROM coerce_to_schema WHERE wt_100d < 0)),
    ('wt_wean', '>= 0', (SELECT count(*) FROM coerce_to_schema WHERE wt_wean < 0)),
    ('wt_200d', '>= 0', (SELECT count(*) FROM coerce_to_schema WHERE wt_200d < 0)),
    ('wt_300d', '>= 0', (SELECT count(*) FROM coerce_to_schema WHERE wt_300d < 0)),
    ('gfw', '>= 0', (SELECT count(*) FROM coerce_to_schema WHERE gfw < 0))
) AS t(column_name, rule, violations)
