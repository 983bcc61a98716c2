-- uses: layer_load, clean_layer, located_messages
SELECT object_id, l.service_id, coalesce(found.x, l.x) AS x, coalesce(found.y, l.y) AS y, line_no AS source_line_no
FROM layer_load l LEFT JOIN (
    SELECT c.object_id, d.line_no, d.x, d.y
    FROM clean_layer c JOIN located_messages d USING (radio, register)
    WHERE NOT coalesce(c.x <> 0 AND c.y <> 0, false) AND d.x <> 0 AND d.y <> 0
    QUALIFY row_number() OVER (PARTITION BY c.object_id ORDER BY d.line_no) = 1
) found USING (object_id)
