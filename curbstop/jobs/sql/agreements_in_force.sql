-- uses: dated_agreements
SELECT * FROM dated_agreements
WHERE status_code IN ('A', 'T')
    AND coalesce(start_date <= DATE '2024-01-15', true) AND coalesce(end_date > DATE '2024-01-15', true)
