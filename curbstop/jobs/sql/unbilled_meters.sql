-- uses: keyed_meters, dated_agreements, agreements_in_force
SELECT DISTINCT trim(m.meter_number, ' ') AS meter_number, m.service_id, last_end_date,
    DATE '2024-01-15' - last_end_date AS days_unbilled
FROM (SELECT * REPLACE (rtrim(service_type, ' ') AS service_type) FROM keyed_meters) m
ANTI JOIN agreements_in_force USING (location_id, service_type)
LEFT JOIN (
    SELECT location_id, service_type, max(end_date) AS last_end_date
    FROM dated_agreements WHERE end_date <= DATE '2024-01-15' GROUP BY ALL
) USING (location_id, service_type)
WHERE rtrim(m.status_code, ' ') <> 'P' AND m.location_id <> 0
