-- uses: service_extract, inventory_extract, device_feed_load, layer_load, suspect_positions, inventory_audit
-- uses: clean_billing, clean_devices, clean_layer, billing_quarantine, device_quarantine, layer_quarantine
-- uses: reconcile, match_left, layer_differences, plan_adds, plan_updates, plan_removes
SELECT 'inventory' AS section, data_issue_type AS name, n_rows FROM inventory_audit
UNION ALL SELECT 'input', 'service_extract', count(*) FROM service_extract
UNION ALL SELECT 'input', 'inventory_extract', count(*) FROM inventory_extract
UNION ALL SELECT 'input', 'device_feed_load', count(*) FROM device_feed_load
UNION ALL SELECT 'input', 'layer_load', count(*) FROM layer_load
UNION ALL SELECT 'clean', 'clean_billing', count(*) FROM clean_billing
UNION ALL SELECT 'clean', 'clean_devices', count(*) FROM clean_devices
UNION ALL SELECT 'clean', 'clean_layer', count(*) FROM clean_layer
UNION ALL SELECT 'audit', 'suspect_positions', count(*) FROM suspect_positions
UNION ALL SELECT 'match', 'match_left', count(*) FROM match_left
UNION ALL SELECT 'match', 'layer_differences', count(*) FROM layer_differences
UNION ALL SELECT 'output', 'plan_adds', count(*) FROM plan_adds
UNION ALL SELECT 'output', 'plan_updates', count(*) FROM plan_updates
UNION ALL SELECT 'output', 'plan_removes', count(*) FROM plan_removes
UNION ALL SELECT 'billing_quarantine', name, count(reason)
    FROM unnest(['duplicate_service_id', 'missing_radio', 'missing_register', 'duplicate_radio', 'duplicate_register'])
        t (name)
    LEFT JOIN billing_quarantine ON reason = name GROUP BY name
UNION ALL SELECT 'device_quarantine', name, count(reason)
    FROM unnest(['missing_radio', 'missing_register', 'duplicate_radio', 'duplicate_register']) t (name)
    LEFT JOIN device_quarantine ON reason = name GROUP BY name
UNION ALL SELECT 'layer_quarantine', name, count(reason)
    FROM unnest(['missing_service_id', 'duplicate_service_id']) t (name)
    LEFT JOIN layer_quarantine ON reason = name GROUP BY name
UNION ALL SELECT 'reconcile', name, count(outcome)
    FROM unnest(['exact', 'wrong_radio', 'wrong_register', 'billing_orphan', 'device_orphan']) t (name)
    LEFT JOIN reconcile ON outcome = name GROUP BY name
UNION ALL SELECT 'plan', 'add_candidates', count(*) FROM plan_adds
UNION ALL SELECT 'plan', 'adds_without_coordinates', count(*) FROM plan_adds WHERE x IS NULL OR y IS NULL
UNION ALL SELECT 'plan', 'changed_rows', count(changed_fields) FROM layer_differences
UNION ALL SELECT 'plan', 'absent_from_billing', count(*) FROM clean_layer ANTI JOIN service_extract USING (service_id)
