-- uses: clean_layer, service_extract
SELECT * FROM clean_layer ANTI JOIN service_extract USING (service_id)
