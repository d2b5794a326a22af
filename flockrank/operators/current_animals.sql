-- Current record per animal tag: the typed line with the latest received_at,
-- ties going to the larger record_id. Lines without a tag are left out.
SELECT * EXCLUDE (rn)
FROM (
    SELECT *,
           row_number() OVER (PARTITION BY animal_id ORDER BY received_at DESC, record_id DESC) AS rn
    FROM coerce_to_schema
    WHERE animal_id IS NOT NULL
)
WHERE rn = 1
