-- uses: point_distances
SELECT * EXCLUDE (cycle) FROM point_distances WHERE distance_ft > 100
