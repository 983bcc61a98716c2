-- uses: service_extract, stream_device_state
SELECT DISTINCT service_id, meter_number, radio, message_time AS last_message_time,
    DATE '2024-01-15' - message_time::DATE AS days_silent
FROM service_extract JOIN stream_device_state USING (radio)
WHERE days_silent >= 7
