-- uses: layer_load, service_extract
WITH strays AS (
    SELECT object_id, service_id, unnest([1, 2, 3, 4]) AS clue,
        unnest([location_id || '/' || sequence || '/' || service_type, meter_number, radio, register]) AS value
    FROM layer_load ANTI JOIN service_extract USING (service_id)
), undrawn AS (
    SELECT service_id, unnest([1, 2, 3, 4]) AS clue,
        unnest([location_id || '/' || sequence || '/' || service_type, meter_number, radio, register]) AS value
    FROM service_extract ANTI JOIN layer_load USING (service_id)
), best AS (
    SELECT object_id, service_id, proposed_service_id,
        string_agg(['place', 'meter_number', 'radio', 'register'][clue], ',' ORDER BY clue) AS evidence
    FROM strays JOIN (
        SELECT clue, value, min(service_id) AS proposed_service_id
        FROM undrawn GROUP BY clue, value HAVING count(DISTINCT service_id) = 1
    ) USING (clue, value)
    GROUP BY object_id, service_id, proposed_service_id
    QUALIFY rank() OVER (PARTITION BY object_id ORDER BY count(*) DESC) = 1
)
SELECT * FROM best QUALIFY count(*) OVER (PARTITION BY object_id) = 1
