-- The adds that the layer can take.
-- uses: plan_adds
SELECT * EXCLUDE (cycle_route) FROM plan_adds
WHERE location_id IS NOT NULL AND cycle IS NOT NULL AND sequence IS NOT NULL
