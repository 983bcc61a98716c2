-- uses: layer_load, retired_rows
SELECT * FROM layer_load ANTI JOIN retired_rows USING (object_id) UNION ALL BY NAME SELECT * FROM retired_rows
