-- uses: located_messages
SELECT * EXCLUDE (message_time), if(radio IS NULL OR register IS NULL, 'quarantine', 'accepted') AS destination
FROM located_messages
