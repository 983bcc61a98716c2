-- A value in a list counts as a value even if it is null.
-- uses: service_extract
SELECT service_id, count(*) AS n_rows, concat_ws(',',
    if(count(DISTINCT [meter_number]) > 1, 'meter_number', NULL),
    if(count(DISTINCT [location_id]) > 1, 'location_id', NULL),
    if(count(DISTINCT [location_on_property]) > 1, 'location_on_property', NULL),
    if(count(DISTINCT [service_type]) > 1, 'service_type', NULL),
    if(count(DISTINCT [meter_size]) > 1, 'meter_size', NULL),
    if(count(DISTINCT [sequence]) > 1, 'sequence', NULL),
    if(count(DISTINCT [address]) > 1, 'address', NULL),
    if(count(DISTINCT [cycle]) > 1, 'cycle', NULL),
    if(count(DISTINCT [install_date]) > 1, 'install_date', NULL),
    if(count(DISTINCT [meter_make]) > 1, 'meter_make', NULL),
    if(count(DISTINCT [radio]) > 1, 'radio', NULL),
    if(count(DISTINCT [register]) > 1, 'register', NULL),
    if(count(DISTINCT [jurisdiction]) > 1, 'jurisdiction', NULL),
    if(count(DISTINCT [rate_class]) > 1, 'rate_class', NULL),
    if(count(DISTINCT [customer_name]) > 1, 'customer_name', NULL),
    if(count(DISTINCT [cycle_route]) > 1, 'cycle_route', NULL)
) AS differing_columns
FROM service_extract
WHERE service_id IS NOT NULL
GROUP BY service_id
HAVING count(*) > 1
