-- uses: match_left, layer_differences
SELECT cycle_route, count(*) AS n_services, count(x) AS n_with_device, count(object_id) AS n_on_layer,
    count(changed_fields) AS n_to_update, count(x) / count(*) AS match_rate
FROM match_left LEFT JOIN layer_differences USING (service_id)
GROUP BY cycle_route
