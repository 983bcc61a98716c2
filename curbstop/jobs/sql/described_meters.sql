-- The meter rows, once per combination of their placement, make and style descriptions.
-- uses: keyed_meters, billing_codes
SELECT m.*, place.description AS location_on_property, make.description AS meter_make,
    style.description AS meter_style
FROM keyed_meters m
LEFT JOIN service_point p ON p.location_id = m.location_id AND p.sequence = m.sequence
    AND rtrim(p.service_type, ' ') = rtrim(m.service_type, ' ')
LEFT JOIN (FROM billing_codes WHERE code_type = 'ML') place ON place.code = rtrim(p.placement_code, ' ')
LEFT JOIN (FROM billing_codes WHERE code_type = 'MM') make ON make.code = rtrim(m.make_code, ' ')
LEFT JOIN (FROM billing_codes WHERE code_type = 'ST') style ON style.code = rtrim(m.style_code, ' ')
