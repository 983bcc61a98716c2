-- The accounts trimmed but not yet typed.
SELECT location_id, trim(cycle, ' ') AS cycle, trim(cycle, ' ') || '-' || trim(route, ' ') AS cycle_route,
    trim(jurisdiction, ' ') AS jurisdiction, trim(rate_class, ' ') AS rate_class
FROM location_account
