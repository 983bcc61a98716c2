-- uses: latest_event
SELECT meter_number, location_id, CASE
    WHEN count(last_event_type) = 2 THEN 'tied_events'
    WHEN location_id <> 0 AND min(last_event_type) = 'REMOVE' THEN 'installed_but_removed'
    WHEN location_id = 0 AND min(last_event_type) = 'INSTALL' THEN 'shelved_but_installed'
    WHEN location_id <> 0 AND count(last_event_type) = 0 THEN 'installed_without_event'
END AS conflict, min(event_text) AS event_text
FROM (SELECT DISTINCT rtrim(meter_number, ' ') AS meter_number, location_id FROM meter)
LEFT JOIN latest_event USING (meter_number)
WHERE meter_number IS NOT NULL AND location_id IS NOT NULL
GROUP BY meter_number, location_id
HAVING conflict IS NOT NULL
