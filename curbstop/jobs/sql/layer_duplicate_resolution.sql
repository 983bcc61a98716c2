-- uses: layer_quarantine, match_left
SELECT service_id, object_id, n_differences, first_value(object_id) OVER (
    PARTITION BY service_id
    ORDER BY status IS NOT DISTINCT FROM 2, NOT coalesce(x <> 0 AND y <> 0, false), n_differences, object_id
) AS keep_object_id
FROM (
    SELECT l.*, if(s.service_id IS NULL, NULL, list_sum([
        l.meter_number IS DISTINCT FROM s.meter_number, l.location_id IS DISTINCT FROM s.location_id,
        l.location_on_property IS DISTINCT FROM s.location_on_property, l.service_type IS DISTINCT FROM s.service_type,
        l.meter_size IS DISTINCT FROM s.meter_size, l.sequence IS DISTINCT FROM s.sequence,
        l.address IS DISTINCT FROM s.address, l.cycle IS DISTINCT FROM s.cycle,
        l.install_date IS DISTINCT FROM s.install_date, l.meter_make IS DISTINCT FROM s.meter_make,
        l.radio IS DISTINCT FROM s.radio, l.register IS DISTINCT FROM s.register,
        l.jurisdiction IS DISTINCT FROM s.jurisdiction, l.rate_class IS DISTINCT FROM s.rate_class,
        l.customer_name IS DISTINCT FROM s.customer_name
    ]::INT[]))::BIGINT AS n_differences
    FROM layer_quarantine l LEFT JOIN match_left s ON s.service_id = l.service_id
    WHERE l.reason = 'duplicate_service_id'
)
