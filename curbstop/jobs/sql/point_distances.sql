-- How far each mapped service's point lies from its device's.
-- uses: match_left, clean_layer
SELECT service_id, l.object_id, s.radio, s.cycle, sqrt((s.x - l.x) ** 2 + (s.y - l.y) ** 2) AS distance_ft,
    NOT (latitude BETWEEN 35.63::DOUBLE AND 35.91::DOUBLE AND longitude BETWEEN -78.97::DOUBLE AND -78.72::DOUBLE)
        AS device_suspect
FROM (FROM match_left WHERE x <> 0 AND y <> 0 AND isfinite(x) AND isfinite(y)) s
JOIN (FROM clean_layer WHERE x <> 0 AND y <> 0 AND isfinite(x) AND isfinite(y)) l USING (service_id)
