-- The fields in use of each feed line, as text. Lists count from 1.
SELECT line_no, cell[5] AS radio, cell[6] AS register, cell[7] AS sent, cell[28] AS installed,
    cell[30] AS latitude, cell[32] AS longitude
FROM (
    SELECT line_no, [
        nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS cell
    FROM device_feed
)
