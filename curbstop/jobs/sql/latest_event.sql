-- uses: work_events
SELECT DISTINCT meter_number, if(event_type = 'S', 'INSTALL', 'REMOVE') AS last_event_type, event_text,
    event_time AS last_event_date
FROM work_events
QUALIFY rank() OVER (
    PARTITION BY meter_number ORDER BY event_text || if(time_packed BETWEEN 60 AND 99, '', ' ' || event_type) DESC
) = 1
