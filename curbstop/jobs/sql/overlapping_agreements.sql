-- uses: dated_agreements
SELECT DISTINCT location_id, service_type, a.customer_id AS customer_a, b.customer_id AS customer_b,
    greatest(a.start_date, b.start_date) AS overlap_start, least(a.end_date, b.end_date) AS overlap_end
FROM dated_agreements a JOIN dated_agreements b USING (location_id, service_type)
WHERE a.status_code IN ('A', 'T') AND b.status_code IN ('A', 'T') AND a.customer_id < b.customer_id
    AND coalesce(overlap_start < overlap_end, true)
