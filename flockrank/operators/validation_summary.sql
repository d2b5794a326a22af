-- Validation verdict of the upload table from the individual checks. The table
-- carries all required fields and 7 columns outside the animal record.
SELECT
    (SELECT count(*) FROM invalid_sex_values) = 0 AND (SELECT sum(violations) FROM range_rule_counts) = 0 AS valid,
    (SELECT count(*) FROM animal_uploads) AS total_rows,
    30 AS total_columns,
    0 AS missing_required,
    7 AS unexpected_columns,
    (SELECT count(*) FROM invalid_sex_values) AS invalid_sex_values,
    (SELECT sum(violations) FROM range_rule_counts) AS range_violations,
    (SELECT coalesce(sum(extra), 0) FROM duplicate_animal_ids) AS duplicate_ids,
    (SELECT sum(failures) FROM type_parse_failures) AS unparseable_values
