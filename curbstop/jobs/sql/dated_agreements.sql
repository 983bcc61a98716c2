-- The agreements with their dates decoded.
SELECT customer_id, location_id, rtrim(service_type, ' ') AS service_type, rtrim(status_code, ' ') AS status_code,
    CASE WHEN 1900 + 100 * start_cc::BIGINT + start_yy BETWEEN 1000 AND 9999
        THEN try(make_date(1900 + 100 * start_cc + start_yy, start_mm, start_dd)) END AS start_date,
    CASE WHEN 1900 + 100 * end_cc::BIGINT + end_yy BETWEEN 1000 AND 9999
        THEN try(make_date(1900 + 100 * end_cc + end_yy, end_mm, end_dd)) END AS end_date
FROM agreement
