-- uses: work_events
SELECT event_date, count(*) FILTER (event_type = 'S') AS n_installs, count(*) FILTER (event_type = 'O') AS n_removals
FROM (SELECT DISTINCT meter_number, event_type, event_date, time_packed FROM work_events)
WHERE event_date IS NOT NULL
GROUP BY event_date
