-- Contemporary-group key from group, season, birth type and rearing type.
SELECT animal_id,
       nullif(concat_ws('_', nullif(mgmt_group, ''), nullif(season, ''), nullif(birth_type, ''), nullif(rear_type, '')), '') AS group_key
FROM clean_animals
