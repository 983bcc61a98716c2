-- uses: sync_replay, layer_differences
SELECT c.action, service_id, c.object_id, c.status, d.changed_fields
FROM sync_replay c LEFT JOIN layer_differences d USING (service_id)
