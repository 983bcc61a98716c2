-- uses: inventory_extract
SELECT data_issue_type,
    if(data_issue_type LIKE 'CLEAN-%' OR data_issue_type = 'UNKNOWN', 'debug', 'bad_data') AS report_group,
    count(meter_status) AS n_rows
FROM (
    SELECT unnest([
        'AUDIT_METER', 'NOT_INSTALLED/NO_WAREHOUSE', 'PURGED/INSTALLED', 'PURGED/ACTIVE_WAREHOUSE',
        'CLEAN-PURGED/SCRAPPED_INVENTORY', 'ACTIVE/INSTALLED/WAREHOUSE', 'CLEAN-ACTIVE/INSTALLED',
        'ACTIVE/INACTIVE_WAREHOUSE', 'CLEAN-ACTIVE/USED_INVENTORY', 'CLEAN-ACTIVE/NEW_INVENTORY', 'UNKNOWN'
    ]) AS data_issue_type
) LEFT JOIN inventory_extract USING (data_issue_type)
GROUP BY data_issue_type
