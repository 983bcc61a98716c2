-- uses: device_texts, device_messages
SELECT field, count(*) FILTER (blank) AS n_blank, count(*) FILTER (converted) AS n_converted,
    count(*) - n_blank - n_converted AS n_lost
FROM (
    SELECT 'install_date', list_distinct([install_cc, install_yy, install_mm, install_dd, 0]) = [0],
        1900 + 100 * install_cc::BIGINT + install_yy BETWEEN 1000 AND 9999
            AND try(make_date(1900 + 100 * install_cc + install_yy, install_mm, install_dd)) IS NOT NULL
    FROM meter
    UNION ALL
    SELECT 'manufacture_date', list_distinct([made_cc, made_yy, made_mm, made_dd, 0]) = [0],
        1900 + 100 * made_cc::BIGINT + made_yy BETWEEN 1000 AND 9999
            AND try(make_date(1900 + 100 * made_cc + made_yy, made_mm, made_dd)) IS NOT NULL
    FROM meter
    UNION ALL
    SELECT 'start_date', list_distinct([start_cc, start_yy, start_mm, start_dd, 0]) = [0],
        1900 + 100 * start_cc::BIGINT + start_yy BETWEEN 1000 AND 9999
            AND try(make_date(1900 + 100 * start_cc + start_yy, start_mm, start_dd)) IS NOT NULL
    FROM agreement
    UNION ALL
    SELECT 'end_date', list_distinct([end_cc, end_yy, end_mm, end_dd, 0]) = [0],
        1900 + 100 * end_cc::BIGINT + end_yy BETWEEN 1000 AND 9999
            AND try(make_date(1900 + 100 * end_cc + end_yy, end_mm, end_dd)) IS NOT NULL
    FROM agreement
    UNION ALL
    SELECT 'event_date', list_distinct([event_cc, event_yy, event_mm, event_dd, 0]) = [0],
        1900 + 100 * event_cc::BIGINT + event_yy BETWEEN 1000 AND 9999
            AND try(make_date(1900 + 100 * event_cc + event_yy, event_mm, event_dd)) IS NOT NULL
    FROM meter_event
    UNION ALL
    SELECT 'purchase_date', coalesce(purchase_packed, 0) = 0, purchase_packed > 0 AND try(make_date(
        2000 + purchase_packed // 10000 % 100, purchase_packed // 100 % 100, purchase_packed % 100)) IS NOT NULL
    FROM meter_purchase
    UNION ALL
    SELECT 'cycle', coalesce(trim(cycle, ' '), '') = '',
        regexp_full_match(trim(cycle, ' '), '[+-]?\d+') AND try_cast(cycle AS BIGINT) IS NOT NULL
    FROM location_account
    UNION ALL
    SELECT 'multiplier', coalesce(trim(attr_value, ' '), '') = '',
        regexp_full_match(attr_value, '(?i)\s*[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|inf|infinity)\s*')
    FROM meter_attribute WHERE rtrim(attr_type, ' ') = 'TC'
    UNION ALL
    SELECT 'device_install_date', coalesce(trim(raw.installed, ' '), '') = '', typed.device_install_date IS NOT NULL
    FROM device_texts raw JOIN device_messages typed USING (line_no)
    UNION ALL
    SELECT 'latitude', coalesce(trim(raw.latitude, ' '), '') = '', typed.latitude IS NOT NULL
    FROM device_texts raw JOIN device_messages typed USING (line_no)
    UNION ALL
    SELECT 'longitude', coalesce(trim(raw.longitude, ' '), '') = '', typed.longitude IS NOT NULL
    FROM device_texts raw JOIN device_messages typed USING (line_no)
) cells (field, blank, converted)
GROUP BY field
