-- uses: layer_load
SELECT * FROM layer_load WHERE service_id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY service_id) = 1
