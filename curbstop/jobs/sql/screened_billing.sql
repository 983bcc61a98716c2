-- Each service row with what the checks find, and the first step that drops it.
-- uses: service_extract
WITH by_id AS (
    SELECT * EXCLUDE (masked_meter_number), count(*) OVER (PARTITION BY service_id) > 1 AS repeated_id,
        NOT repeated_id AND radio IS NOT NULL AND register IS NOT NULL AS complete
    FROM service_extract
), by_identifier AS (
    SELECT *, complete AND count_if(complete) OVER (PARTITION BY radio) > 1 AS repeated_radio,
        complete AND count_if(complete) OVER (PARTITION BY register) > 1 AS repeated_register
    FROM by_id
)
SELECT *, CASE
    WHEN repeated_id THEN 'duplicate_service_id'
    WHEN NOT complete THEN 'missing_identifier'
    WHEN repeated_radio THEN 'duplicate_radio'
    WHEN count_if(complete AND NOT repeated_radio) OVER (PARTITION BY register) > 1 THEN 'duplicate_register'
END AS dropped_by
FROM by_identifier
