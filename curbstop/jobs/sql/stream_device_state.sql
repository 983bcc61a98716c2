-- uses: device_messages
SELECT radio, line_no, message_time, register, longitude, latitude, count(*) OVER (PARTITION BY radio) AS n_lines
FROM device_messages
WHERE radio IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY radio ORDER BY message_time DESC NULLS LAST, line_no DESC) = 1
