-- uses: layer_load, sync_replay_apply
SELECT * FROM layer_load ANTI JOIN sync_replay_apply USING (object_id)
UNION ALL BY NAME SELECT * EXCLUDE (action) FROM sync_replay_apply
