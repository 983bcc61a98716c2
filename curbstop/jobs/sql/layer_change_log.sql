-- uses: layer_differences, clean_layer, plan_updates, plan_removes
SELECT service_id, field, 'update' AS action, d.object_id, before.value AS old_value, after.value AS new_value
FROM (SELECT service_id, object_id, unnest(string_split(changed_fields, ',')) AS field FROM layer_differences) d
LEFT JOIN (
    UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM clean_layer)
    ON COLUMNS(* EXCLUDE (service_id)) INTO NAME field VALUE value
) before USING (service_id, field)
LEFT JOIN (
    UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM plan_updates)
    ON COLUMNS(* EXCLUDE (service_id)) INTO NAME field VALUE value
) after USING (service_id, field)
UNION ALL
SELECT service_id, 'status', 'remove', object_id, status::VARCHAR, '2'
FROM clean_layer SEMI JOIN plan_removes USING (service_id)
