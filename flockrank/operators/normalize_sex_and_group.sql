-- Current animals with sex synonyms mapped and upper-case management groups.
SELECT * REPLACE (
    CASE sex WHEN 'Female' THEN 'Ewe' WHEN 'Male' THEN 'Ram' WHEN 'Castrated' THEN 'Wether' ELSE sex END AS sex,
    upper(mgmt_group) AS mgmt_group)
FROM current_animals
