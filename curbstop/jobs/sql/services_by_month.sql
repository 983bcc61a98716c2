-- uses: dated_agreements
SELECT month_start, service_type, count(*) AS n_locations, count(*) FILTER (n_customers > 1) AS n_shared
FROM (
    SELECT first_day::DATE AS month_start, service_type, location_id, count(DISTINCT customer_id) AS n_customers
    FROM generate_series(DATE '1994-01-01', DATE '2024-01-01', INTERVAL 1 MONTH) months (first_day)
    JOIN dated_agreements
        ON coalesce(start_date, '-infinity') <= first_day::DATE AND coalesce(end_date, 'infinity') > first_day::DATE
    WHERE customer_id IS NOT NULL AND location_id IS NOT NULL AND service_type IS NOT NULL
    GROUP BY ALL
)
GROUP BY month_start, service_type
