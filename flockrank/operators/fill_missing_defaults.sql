-- Current animals with 'Unknown' parents and reason and a 0 cull flag where missing.
SELECT * REPLACE (coalesce(sire_id, 'Unknown') AS sire_id, coalesce(dam_id, 'Unknown') AS dam_id,
                  coalesce(cull_reason, 'Unknown') AS cull_reason, coalesce(cull_flag, 0) AS cull_flag)
FROM current_animals
