-- Survivors with at least one cull reason.
SELECT animal_id, sex, reasons, cull_reasons FROM selection_scored WHERE cull_recommended
