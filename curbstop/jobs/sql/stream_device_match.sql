-- uses: device_messages, clean_billing
SELECT d.line_no, d.radio, d.register, CASE
    WHEN by_radio.register = d.register THEN 'exact'
    WHEN by_radio.radio IS NOT NULL AND by_register.radio IS NOT NULL THEN 'crossed'
    WHEN by_register.radio IS NOT NULL THEN 'wrong_radio'
    WHEN by_radio.radio IS NOT NULL THEN 'wrong_register'
    ELSE 'unmatched'
END AS outcome, by_radio.service_id AS radio_service_id, by_register.service_id AS register_service_id
FROM device_messages d
LEFT JOIN clean_billing by_radio ON by_radio.radio = d.radio
LEFT JOIN clean_billing by_register ON by_register.register = d.register
WHERE d.radio IS NOT NULL AND d.register IS NOT NULL
