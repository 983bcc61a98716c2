-- uses: layer_load, inserted_rows
SELECT * FROM layer_load UNION ALL BY NAME SELECT * FROM inserted_rows
