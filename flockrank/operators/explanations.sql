-- Strengths, weaknesses and advice of each survivor from its category scores.
SELECT animal_id,
    list_filter([
        CASE WHEN growth_score > 0.7 THEN 'Strong growth performance' END,
        CASE WHEN wool_score > 0.7 THEN 'Strong wool performance' END,
        CASE WHEN reproduction_score > 0.7 THEN 'Strong reproduction performance' END,
        CASE WHEN health_score > 0.7 THEN 'Strong health performance' END,
        CASE WHEN temperament_score > 0.7 THEN 'Strong temperament performance' END], lambda x: x IS NOT NULL) AS strengths,
    list_filter([
        CASE WHEN growth_score < 0.3 THEN 'Poor growth performance' END,
        CASE WHEN wool_score < 0.3 THEN 'Poor wool performance' END,
        CASE WHEN reproduction_score < 0.3 THEN 'Poor reproduction performance' END,
        CASE WHEN health_score < 0.3 THEN 'Poor health performance' END,
        CASE WHEN temperament_score < 0.3 THEN 'Poor temperament performance' END], lambda x: x IS NOT NULL) AS weaknesses,
    list_filter([
        CASE WHEN growth_score < 0.3 THEN 'Focus on improving growth performance' END,
        CASE WHEN health_score < 0.3 THEN 'Address health issues' END,
        CASE WHEN reproduction_score < 0.3 THEN 'Improve reproductive performance' END], lambda x: x IS NOT NULL) AS recommendations
FROM selection_scored
