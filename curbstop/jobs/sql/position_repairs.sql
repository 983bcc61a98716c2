-- uses: suspect_positions
SELECT radio, register, longitude, latitude,
    CASE
        WHEN longitude BETWEEN 35.63e0 AND 35.91e0 AND latitude BETWEEN -78.97e0 AND -78.72e0 THEN 'swapped'
        WHEN latitude BETWEEN 35.63e0 AND 35.91e0 AND longitude BETWEEN 78.72e0 AND 78.97e0 THEN 'longitude_sign'
        WHEN latitude BETWEEN -35.91e0 AND -35.63e0 AND longitude BETWEEN -78.97e0 AND -78.72e0 THEN 'latitude_sign'
        WHEN latitude <> 0 AND longitude <> 0 AND isfinite(latitude) AND isfinite(longitude) THEN 'outside_area'
        ELSE 'missing'
    END AS fault,
    CASE WHEN fault = 'swapped' THEN latitude WHEN fault LIKE '%sign' THEN -abs(longitude) END AS repaired_longitude,
    CASE WHEN fault = 'swapped' THEN longitude WHEN fault LIKE '%sign' THEN abs(latitude) END AS repaired_latitude
FROM suspect_positions
