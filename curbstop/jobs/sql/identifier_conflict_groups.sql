-- Every radio that no lesser radio shares a register with spreads its name; the least name to arrive wins.
-- uses: service_extract, device_feed_load
WITH RECURSIVE links AS MATERIALIZED (
    SELECT * FROM (SELECT radio, register FROM service_extract UNION SELECT radio, register FROM device_feed_load)
    WHERE radio IS NOT NULL AND register IS NOT NULL
), stars AS MATERIALIZED (
    SELECT radio, min(radio) OVER (PARTITION BY register) AS hub FROM links
), steps AS MATERIALIZED (
    SELECT radio, hub AS next FROM stars UNION SELECT hub, radio FROM stars
), reached (origin, radio) AS (
    SELECT radio, radio FROM stars GROUP BY radio HAVING min(hub) = radio
    UNION
    SELECT origin, next FROM reached JOIN steps USING (radio) WHERE next > origin
), members AS (
    SELECT DISTINCT unnest(['radio', 'register']) AS kind, unnest([radio, register]) AS identifier, group_id
    FROM links JOIN (SELECT radio, min(origin) AS group_id FROM reached GROUP BY radio) USING (radio)
)
SELECT *, count(*) FILTER (kind = 'radio') OVER tangle AS n_radios,
    count(*) FILTER (kind = 'register') OVER tangle AS n_registers
FROM members
WINDOW tangle AS (PARTITION BY group_id)
QUALIFY count(*) OVER tangle > 2
