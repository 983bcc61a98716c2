-- The layer rows that the removes change, as they are afterwards.
-- uses: layer_load, plan_removes
SELECT * REPLACE (2::BIGINT AS status) FROM layer_load SEMI JOIN plan_removes USING (service_id)
