-- uses: reconcile, clean_billing, clean_devices
SELECT r.outcome, b.*, d.* RENAME (radio AS device_radio, register AS device_register)
FROM reconcile r JOIN clean_billing b ON b.radio = r.radio JOIN clean_devices d ON d.radio = r.device_radio
WHERE r.outcome <> 'exact'
