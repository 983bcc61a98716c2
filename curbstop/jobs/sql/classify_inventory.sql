-- uses: classified_meters
SELECT trim(meter_number, ' ') AS meter_number, location_id, meter_status, shelf AS warehouse_code, data_issue_type
FROM classified_meters
