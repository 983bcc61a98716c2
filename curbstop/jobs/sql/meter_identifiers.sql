-- uses: keyed_meters
SELECT trim(meter_number, ' ') AS meter_number, location_id, service_id,
    'XXXXX' || right(trim(meter_number, ' '), 5) AS masked_meter_number
FROM keyed_meters
