SELECT child_table, parent_table, count(*) AS n_rows, count(*) - count(key) AS n_null,
    count(key) FILTER (found IS NOT TRUE) AS n_broken, count(DISTINCT key) FILTER (found IS NOT TRUE) AS n_broken_keys
FROM (
    SELECT 'meter_purchase', 'meter', key, key IN (SELECT rtrim(meter_number, ' ') FROM meter)
    FROM (SELECT rtrim(meter_number, ' ') AS key FROM meter_purchase)
    UNION ALL
    SELECT 'meter_attribute', 'meter', key, key IN (SELECT rtrim(meter_number, ' ') FROM meter)
    FROM (SELECT rtrim(meter_number, ' ') AS key FROM meter_attribute)
    UNION ALL
    SELECT 'meter_event', 'meter', key, key IN (SELECT rtrim(meter_number, ' ') FROM meter)
    FROM (SELECT rtrim(meter_number, ' ') AS key FROM meter_event)
    UNION ALL
    SELECT 'meter', 'location_address', key, key IN (SELECT location_id::VARCHAR FROM location_address)
    FROM (SELECT location_id::VARCHAR AS key FROM meter WHERE location_id IS DISTINCT FROM 0)
    UNION ALL
    SELECT 'meter', 'location_account', key, key IN (SELECT location_id::VARCHAR FROM location_account)
    FROM (SELECT location_id::VARCHAR AS key FROM meter WHERE location_id IS DISTINCT FROM 0)
    UNION ALL
    SELECT 'agreement', 'location_account', key, key IN (SELECT location_id::VARCHAR FROM location_account)
    FROM (SELECT location_id::VARCHAR AS key FROM agreement)
    UNION ALL
    SELECT 'meter', 'service_point', key,
        key IN (SELECT location_id || '/' || sequence || '/' || rtrim(service_type, ' ') FROM service_point)
    FROM (
        SELECT location_id || '/' || sequence || '/' || rtrim(service_type, ' ') AS key
        FROM meter WHERE location_id IS DISTINCT FROM 0
    )
    UNION ALL
    SELECT 'agreement', 'account_holder', key, key IN (SELECT customer_id::VARCHAR FROM account_holder)
    FROM (SELECT customer_id::VARCHAR AS key FROM agreement)
) links (child_table, parent_table, key, found)
GROUP BY child_table, parent_table
