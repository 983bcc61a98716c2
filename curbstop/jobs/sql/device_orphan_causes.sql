-- uses: reconcile, service_extract
WITH orphans AS (
    SELECT device_radio AS radio, device_register AS register FROM reconcile WHERE outcome = 'device_orphan'
), booked AS (
    SELECT rtrim(a.attr_type, ' ') AS attr_type, trim(a.attr_value, ' ') AS identifier,
        rtrim(m.meter_number, ' ') AS meter_number, rtrim(m.status_code, ' ') AS status_code, m.location_id
    FROM meter_attribute a JOIN meter m ON rtrim(a.meter_number, ' ') = rtrim(m.meter_number, ' ')
), traced AS (
    SELECT radio, booked.* FROM orphans JOIN booked ON attr_type = 'FX' AND identifier = radio
    UNION ALL SELECT radio, booked.* FROM orphans JOIN booked ON attr_type = 'ER' AND identifier = register
)
SELECT radio, register, CASE
    WHEN radio IN (SELECT radio FROM service_extract) OR register IN (SELECT register FROM service_extract)
        THEN 'quarantined_service'
    WHEN count(meter_number) = 0 THEN 'unknown'
    WHEN bool_or(status_code = 'P') THEN 'purged'
    WHEN bool_or(location_id = 0) THEN 'not_installed'
    ELSE 'other'
END AS cause, count(DISTINCT meter_number) AS n_meters
FROM orphans LEFT JOIN traced USING (radio)
GROUP BY radio, register
