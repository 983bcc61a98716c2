-- uses: clean_layer, match_left
SELECT l.object_id, l.service_id, l.address, CASE
    WHEN s.service_id IS NULL THEN 'not_in_billing'
    WHEN s.x IS NULL THEN 'no_device'
    WHEN s.x = 0 OR s.y = 0 THEN 'device_has_no_position'
    ELSE 'backfill'
END AS remedy
FROM clean_layer l LEFT JOIN match_left s ON s.service_id = l.service_id
WHERE l.status IS DISTINCT FROM 2 AND NOT coalesce(l.x <> 0 AND l.y <> 0, false)
