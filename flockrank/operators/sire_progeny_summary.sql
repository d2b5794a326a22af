-- Sires ranked by the mean balanced composite of their progeny.
WITH s AS (
    SELECT k.sire_id, c.composite_score
    FROM category_and_composite_scores c JOIN animal_kpis k USING (animal_id)
    WHERE k.sire_id IS NOT NULL AND k.sire_id <> 'Unknown'
),
g AS (
    SELECT sire_id, count(*) AS progeny, avg(composite_score) AS mean_composite, max(composite_score) AS best_composite
    FROM s GROUP BY sire_id
)
SELECT *, rank() OVER (ORDER BY mean_composite DESC) AS sire_rank FROM g
