-- uses: purchase_texts
SELECT DISTINCT trim(m.meter_number, ' ') AS meter_number,
    CASE WHEN 1900 + 100 * install_cc::BIGINT + install_yy BETWEEN 1000 AND 9999
        THEN try(make_date(1900 + 100 * install_cc + install_yy, install_mm, install_dd))
    END::TIMESTAMP AS install_date,
    CASE WHEN 1900 + 100 * made_cc::BIGINT + made_yy BETWEEN 1000 AND 9999
        THEN try(make_date(1900 + 100 * made_cc + made_yy, made_mm, made_dd))
    END::TIMESTAMP AS manufacture_date,
    try_strptime(p.purchase_date, '%Y-%m-%d') AS purchase_date
FROM meter m LEFT JOIN purchase_texts p ON p.meter_number = rtrim(m.meter_number, ' ')
