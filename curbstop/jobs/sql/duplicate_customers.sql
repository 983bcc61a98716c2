SELECT *, min(customer_id) OVER (PARTITION BY location_id, customer_name) AS same_as
FROM (
    SELECT DISTINCT location_id, trim(customer_name, ' ') AS customer_name, customer_id
    FROM agreement JOIN account_holder USING (customer_id)
)
WHERE location_id IS NOT NULL AND customer_name <> ''
QUALIFY customer_id > same_as
