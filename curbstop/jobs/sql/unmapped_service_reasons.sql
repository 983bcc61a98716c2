-- uses: screened_billing, clean_devices, layer_load
SELECT DISTINCT b.service_id, CASE
    WHEN dropped_by IS NOT NULL THEN dropped_by
    WHEN b.radio NOT IN (SELECT radio FROM clean_devices)
        AND b.register NOT IN (SELECT register FROM clean_devices) THEN 'no_device'
    WHEN d.radio IS NULL THEN 'half_match'
    WHEN location_id IS NULL OR cycle IS NULL OR sequence IS NULL THEN 'rejected'
    WHEN d.x = 0 OR d.y = 0 THEN 'added_without_position'
    ELSE 'added'
END AS reason
FROM screened_billing b
ANTI JOIN layer_load USING (service_id)
LEFT JOIN clean_devices d ON d.radio = b.radio AND d.register = b.register
WHERE b.service_id IS NOT NULL
