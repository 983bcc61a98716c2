-- The meter rows with their status and inventory class.
-- uses: keyed_meters
SELECT *, if(purged, 'PURGED', 'ACTIVE') AS meter_status,
    coalesce(
        if(shelf = 'AM', 'AUDIT_METER', NULL),
        if(NOT installed AND shelf = '', 'NOT_INSTALLED/NO_WAREHOUSE', NULL),
        if(installed, if(purged, 'PURGED/INSTALLED',
            if(shelf <> '', 'ACTIVE/INSTALLED/WAREHOUSE', 'CLEAN-ACTIVE/INSTALLED')), NULL),
        if(purged, if_purged, if_active),
        'UNKNOWN'
    ) AS data_issue_type
FROM (
    SELECT *, trim(warehouse_code, ' ') AS shelf, location_id <> 0 AS installed,
        coalesce(rtrim(status_code, ' ') = 'P', false) AS purged
    FROM keyed_meters
) LEFT JOIN (VALUES
    ('OP', 'CLEAN-ACTIVE/NEW_INVENTORY', 'PURGED/ACTIVE_WAREHOUSE'),
    ('UW', 'CLEAN-ACTIVE/USED_INVENTORY', 'PURGED/ACTIVE_WAREHOUSE'),
    ('SW', 'ACTIVE/INACTIVE_WAREHOUSE', 'CLEAN-PURGED/SCRAPPED_INVENTORY'),
    ('WW', 'ACTIVE/INACTIVE_WAREHOUSE', 'CLEAN-PURGED/SCRAPPED_INVENTORY')
) shelves (shelf, if_active, if_purged) USING (shelf)
