-- uses: clean_billing, clean_devices
SELECT b.*, d.* RENAME (radio AS device_radio, register AS device_register)
FROM clean_billing b JOIN clean_devices d ON b.radio = d.radio AND b.register = d.register
