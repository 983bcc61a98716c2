-- uses: inventory_extract
SELECT meter_make, nullif(trim(meter_size, ' '), '') AS meter_size,
    count(DISTINCT meter_number) FILTER (data_issue_type = 'CLEAN-ACTIVE/NEW_INVENTORY') AS n_new,
    count(DISTINCT meter_number) FILTER (data_issue_type = 'CLEAN-ACTIVE/USED_INVENTORY') AS n_used,
    count(DISTINCT meter_number) FILTER (data_issue_type = 'CLEAN-ACTIVE/INSTALLED') AS n_installed,
    min(manufacture_date) FILTER (data_issue_type <> 'CLEAN-ACTIVE/INSTALLED') AS oldest_stock_made
FROM inventory_extract
WHERE data_issue_type LIKE 'CLEAN-ACTIVE/%'
GROUP BY 1, 2
