-- uses: dated_agreements
SELECT DISTINCT *, CASE
    WHEN end_date < start_date THEN 'ends_before_start'
    WHEN coalesce(status_code, '') NOT IN ('A', 'T', 'F', 'I') THEN 'unknown_status'
    WHEN status_code IN ('A', 'T') AND end_date <= DATE '2024-01-15' THEN 'running_but_ended'
    WHEN status_code IN ('F', 'I') AND coalesce(start_date <= DATE '2024-01-15', true)
        AND coalesce(end_date > DATE '2024-01-15', true) THEN 'closed_but_running'
END AS conflict
FROM dated_agreements
WHERE conflict IS NOT NULL
