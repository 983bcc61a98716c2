-- The typed fields of each feed line.
-- uses: device_texts
SELECT line_no, radio, register,
    CASE
        WHEN installed LIKE '0000%' THEN NULL
        WHEN regexp_full_match(installed, '\d{14}') THEN try_strptime(installed, '%Y%m%d%H%M%S')
        WHEN regexp_full_match(installed, '\d{4}-\d\d?-\d\d?( \d\d?:\d\d?:\d\d?(\.\d{1,6})?)?')
            THEN try_strptime(split_part(installed, '.', 1), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d'])
    END AS device_install_date,
    CASE WHEN regexp_full_match(longitude, '(?i)\s*[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|inf|infinity)\s*')
        THEN try_cast(regexp_replace(longitude, '\s', '', 'g') AS DOUBLE) END AS longitude,
    CASE WHEN regexp_full_match(latitude, '(?i)\s*[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|inf|infinity)\s*')
        THEN try_cast(regexp_replace(latitude, '\s', '', 'g') AS DOUBLE) END AS latitude,
    CASE
        WHEN sent LIKE '0000%' THEN NULL
        WHEN regexp_full_match(sent, '\d{14}') THEN try_strptime(sent, '%Y%m%d%H%M%S')
        WHEN regexp_full_match(sent, '\d{4}-\d\d?-\d\d?( \d\d?:\d\d?:\d\d?(\.\d{1,6})?)?')
            THEN try_strptime(split_part(sent, '.', 1), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d'])
    END AS message_time
FROM device_texts
