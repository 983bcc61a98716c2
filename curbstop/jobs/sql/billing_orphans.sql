-- uses: clean_billing, clean_devices
SELECT * FROM clean_billing
WHERE radio NOT IN (SELECT radio FROM clean_devices) AND register NOT IN (SELECT register FROM clean_devices)
