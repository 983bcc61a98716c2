-- uses: updated_rows, retired_rows, inserted_rows
SELECT 'update' AS action, * FROM updated_rows
UNION ALL BY NAME SELECT 'remove' AS action, * FROM retired_rows
UNION ALL BY NAME SELECT 'add' AS action, * FROM inserted_rows
