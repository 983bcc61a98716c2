-- Each meter's attributes, not yet typed.
SELECT rtrim(meter_number, ' ') AS meter_number,
    trim(max(attr_value) FILTER (rtrim(attr_type, ' ') = 'TC'), ' ') AS multiplier,
    trim(max(attr_value) FILTER (rtrim(attr_type, ' ') = 'FX'), ' ') AS radio,
    trim(max(attr_value) FILTER (rtrim(attr_type, ' ') = 'ER'), ' ') AS register
FROM meter_attribute
WHERE meter_number IS NOT NULL AND rtrim(attr_type, ' ') IN ('TC', 'FX', 'ER')
GROUP BY 1
