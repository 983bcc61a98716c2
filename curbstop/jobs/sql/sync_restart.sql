-- A change is planned by every attempt up to the one that stores it.
-- uses: sync_replay
SELECT attempt, action, service_id, attempt IS NOT DISTINCT FROM stored_by AS applied
FROM (
    SELECT *, unnest(generate_series(1, coalesce(stored_by, 3))) AS attempt
    FROM (
        SELECT action, service_id, CASE
            WHEN action <> 'add' THEN 2
            WHEN location_id IS NOT NULL AND cycle IS NOT NULL AND sequence IS NOT NULL THEN 1
        END AS stored_by
        FROM sync_replay
    )
)
