-- Missing critical fields, inconsistent weight progression and extreme worm counts.
SELECT * FROM (
    SELECT 'missing_data' AS category, 'animal_id' AS subject, count(*) FILTER (WHERE animal_id IS NULL) AS n FROM coerce_to_schema
    UNION ALL SELECT 'missing_data', 'sex', count(*) FILTER (WHERE sex IS NULL) FROM coerce_to_schema
    UNION ALL SELECT 'missing_data', 'birth_date', count(*) FILTER (WHERE birth_date IS NULL) FROM coerce_to_schema
    UNION ALL SELECT 'missing_data', 'mgmt_group', count(*) FILTER (WHERE mgmt_group IS NULL) FROM coerce_to_schema
    UNION ALL SELECT 'inconsistencies', 'weight_progression',
        count(*) FILTER (WHERE wt_100d < wt_birth OR wt_200d < wt_100d) FROM coerce_to_schema
    UNION ALL SELECT 'outliers', 'extreme_fec', count(*) FILTER (WHERE fec_count > 1000) FROM coerce_to_schema
) WHERE n > 0
