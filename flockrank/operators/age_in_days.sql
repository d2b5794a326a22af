-- Whole days from birth to 2026-07-01.
SELECT animal_id, birth_date, CAST(DATE '2026-07-01' - birth_date AS INTEGER) AS age_days FROM current_animals
