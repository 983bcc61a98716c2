-- The meter rows with their service id.
SELECT *,
    right('000000000' || location_id, 9) || '-' || trim(service_type, ' ') || '-' || right('00000' || sequence, 5)
        AS service_id
FROM meter
