-- uses: address_lines, account_texts
SELECT DISTINCT location_id, coalesce(address, '') AS address,
    CASE WHEN regexp_full_match(cycle, '[+-]?\d+') THEN try_cast(cycle AS BIGINT) END AS cycle,
    cycle_route, jurisdiction, rate_class
FROM address_lines FULL JOIN account_texts USING (location_id)
WHERE location_id IS NOT NULL
