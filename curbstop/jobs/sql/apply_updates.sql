-- uses: layer_load, updated_rows
SELECT * FROM layer_load ANTI JOIN updated_rows USING (object_id) UNION ALL BY NAME SELECT * FROM updated_rows
