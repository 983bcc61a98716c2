-- Each feed line with its planar point and the verdict on its position.
-- uses: device_messages
SELECT * EXCLUDE (phi, e_sin, radius, angle),
    coalesce(round(2000000 + radius * sin(angle), 1), 0) AS x,
    coalesce(round(30182963.233728487::DOUBLE - radius * cos(angle), 1), 0) AS y,
    NOT coalesce(latitude BETWEEN 35.63::DOUBLE AND 35.91::DOUBLE
        AND longitude BETWEEN -78.97::DOUBLE AND -78.72::DOUBLE, false) AS suspect
FROM (
    SELECT *,
        if(abs(latitude) < 90, radians(latitude), NULL) AS phi,
        0.08181919104281579e0 * sin(phi) AS e_sin,
        43235873.57465012e0 * pow(
            tan(pi() / 4 - phi / 2) / pow((1 - e_sin) / (1 + e_sin), 0.08181919104281579e0 / 2), 0.5771702552412842e0
        ) AS radius,
        if(abs(longitude) <= 180, 0.5771702552412842e0 * radians(longitude + 79), NULL) AS angle
    FROM device_messages
)
