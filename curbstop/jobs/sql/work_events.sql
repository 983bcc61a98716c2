-- The installs and removals whose date and time are filled in.
SELECT *, CASE WHEN length(event_text) = 19 THEN try_strptime(event_text, '%Y-%m-%d %H:%M:%S') END AS event_time
FROM (
    SELECT rtrim(meter_number, ' ') AS meter_number, rtrim(event_type, ' ') AS event_type, time_packed,
        printf('%d-%02d-%02d ', 1900 + 100 * event_cc::BIGINT + event_yy, event_mm, event_dd % 100) || CASE
            WHEN time_packed BETWEEN 60 AND 99 THEN printf('00:01:%02d', time_packed - 60)
            ELSE printf('%02d:%02d:%02d', time_packed // 10000 % 100, time_packed // 100 % 100, time_packed % 100)
        END AS event_text,
        CASE WHEN 1900 + 100 * event_cc::BIGINT + event_yy BETWEEN 1000 AND 9999
            THEN try(make_date(1900 + 100 * event_cc + event_yy, event_mm, event_dd)) END AS event_date
    FROM meter_event
    WHERE meter_number IS NOT NULL AND rtrim(event_type, ' ') IN ('S', 'O')
        AND event_cc >= 0 AND event_yy >= 0 AND event_mm BETWEEN 1 AND 12 AND event_dd > 0 AND time_packed >= 0
)
