-- uses: clean_billing, clean_devices
SELECT * RENAME (radio AS device_radio, register AS device_register) FROM clean_devices
WHERE radio NOT IN (SELECT radio FROM clean_billing) AND register NOT IN (SELECT register FROM clean_billing)
