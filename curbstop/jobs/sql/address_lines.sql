-- One line per address row.
SELECT location_id,
    concat_ws(' ', nullif(trim(house_number, ' '), ''), nullif(trim(pre_direction, ' '), ''),
        nullif(trim(street_name, ' '), ''), nullif(trim(street_suffix, ' '), ''),
        nullif(trim(post_direction, ' '), ''), nullif(trim(unit, ' '), '')) AS address
FROM location_address
