-- uses: work_events
SELECT meter_number, event_time AS installed_at, lead(event_time) OVER history AS ended_at,
    lead(if(event_type = 'S', 'INSTALL', 'REMOVE')) OVER history AS ended_by
FROM (SELECT DISTINCT meter_number, event_time, event_type FROM work_events WHERE event_time IS NOT NULL)
WINDOW history AS (PARTITION BY meter_number ORDER BY event_time, event_type)
QUALIFY event_type = 'S'
