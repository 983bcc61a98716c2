-- The layer rows that the updates change, as they are afterwards.
-- uses: layer_load, plan_updates
SELECT l.object_id, u.* EXCLUDE (cycle_route, object_id, status, x, y),
    coalesce(u.x, l.x) AS x, coalesce(u.y, l.y) AS y, u.status,
    l.created_user, l.created_date, l.last_edited_user, l.last_edited_date
FROM layer_load l JOIN plan_updates u USING (service_id)
