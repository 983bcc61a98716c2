-- uses: described_meters
SELECT DISTINCT trim(meter_number, ' ') AS meter_number, location_on_property, meter_make, meter_style
FROM described_meters
