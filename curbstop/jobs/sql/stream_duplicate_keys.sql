-- uses: device_messages
SELECT kind, identifier, count(*) AS n_lines, min(line_no) AS first_line_no, max(line_no) AS last_line_no
FROM (
    SELECT line_no, unnest(['radio', 'register']) AS kind, unnest([radio, register]) AS identifier
    FROM device_messages
    WHERE radio IS NOT NULL AND register IS NOT NULL
)
GROUP BY kind, identifier
HAVING count(*) > 1
