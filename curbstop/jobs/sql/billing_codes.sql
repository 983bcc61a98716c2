-- Billing's share of the code table.
SELECT rtrim(code_type, ' ') AS code_type, rtrim(code, ' ') AS code, trim(description, ' ') AS description
FROM code_lookup
WHERE rtrim(application, ' ') = 'UT'
