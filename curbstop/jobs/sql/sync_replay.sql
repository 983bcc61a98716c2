-- uses: plan_updates, plan_adds, plan_removes
SELECT 'update' AS action, * FROM plan_updates
UNION ALL BY NAME SELECT 'add' AS action, * FROM plan_adds
UNION ALL BY NAME SELECT 'remove' AS action, * FROM plan_removes
