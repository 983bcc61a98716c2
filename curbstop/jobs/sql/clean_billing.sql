-- uses: screened_billing
SELECT * EXCLUDE (repeated_id, complete, repeated_radio, repeated_register, dropped_by)
FROM screened_billing
WHERE dropped_by IS NULL
