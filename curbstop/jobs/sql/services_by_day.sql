-- The service extract for each of the days that the statements look at.
-- uses: described_meters, address_lines, account_texts, attribute_texts, dated_agreements
SELECT * REPLACE (
    nullif(meter_number, '') AS meter_number, nullif(location_on_property, '') AS location_on_property,
    nullif(service_type, '') AS service_type, nullif(meter_size, '') AS meter_size, nullif(address, '') AS address,
    nullif(meter_make, '') AS meter_make, nullif(radio, '') AS radio, nullif(register, '') AS register,
    nullif(jurisdiction, '') AS jurisdiction, nullif(rate_class, '') AS rate_class,
    nullif(customer_name, '') AS customer_name,
    CASE WHEN regexp_full_match(cycle, '[+-]?\d+') THEN try_cast(cycle AS BIGINT) END AS cycle,
    CASE WHEN install_date LIKE '____-%' THEN try_strptime(install_date, '%Y-%m-%d') END AS install_date
)
FROM (
    SELECT DISTINCT as_of, m.service_id, trim(m.meter_number, ' ') AS meter_number, m.location_id,
        m.location_on_property, trim(m.service_type, ' ') AS service_type, trim(m.meter_size, ' ') AS meter_size,
        m.sequence, coalesce(line.address, '') AS address, account.cycle,
        CASE WHEN m.install_mm BETWEEN 1 AND 12 AND m.install_dd > 0
            THEN (1900 + 100 * m.install_cc::BIGINT + m.install_yy) || '-' || m.install_mm || '-' || m.install_dd END
            AS install_date,
        m.meter_make, kit.radio, kit.register, account.jurisdiction, account.rate_class,
        trim(holder.customer_name, ' ') AS customer_name, account.cycle_route,
        'XXXXX' || right(trim(m.meter_number, ' '), 5) AS masked_meter_number
    FROM (SELECT *, unnest([DATE '2024-01-15', DATE '2024-02-15']) AS as_of FROM described_meters) m
    LEFT JOIN address_lines line ON line.location_id = m.location_id
    LEFT JOIN account_texts account ON account.location_id = m.location_id
    LEFT JOIN attribute_texts kit ON kit.meter_number = rtrim(m.meter_number, ' ')
    LEFT JOIN (FROM dated_agreements WHERE status_code IN ('A', 'T')) a
        ON a.location_id = m.location_id AND a.service_type = rtrim(m.service_type, ' ')
        AND coalesce(a.start_date, '-infinity') <= as_of AND coalesce(a.end_date, 'infinity') > as_of
    LEFT JOIN account_holder holder ON holder.customer_id = a.customer_id
    WHERE rtrim(m.status_code, ' ') <> 'P' AND m.location_id <> 0
)
