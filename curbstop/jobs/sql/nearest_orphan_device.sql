-- uses: reconcile, clean_layer
SELECT l.service_id, count(d.device_radio) OVER (PARTITION BY l.service_id) AS n_candidates,
    d.device_radio, d.device_register, sqrt((d.x - l.x) ** 2 + (d.y - l.y) ** 2) AS distance_ft
FROM (FROM clean_layer WHERE x <> 0 AND y <> 0 AND isfinite(x) AND isfinite(y)) l
SEMI JOIN (FROM reconcile WHERE outcome = 'billing_orphan') USING (service_id)
LEFT JOIN (FROM reconcile WHERE outcome = 'device_orphan' AND x <> 0 AND y <> 0) d
    ON sqrt((d.x - l.x) ** 2 + (d.y - l.y) ** 2) <= 100
QUALIFY row_number() OVER (PARTITION BY l.service_id ORDER BY distance_ft, d.device_radio) = 1
