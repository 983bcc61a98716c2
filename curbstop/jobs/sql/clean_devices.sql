-- uses: reproject_points
SELECT * FROM (
    SELECT * FROM reproject_points
    WHERE radio IS NOT NULL AND register IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY radio) = 1
)
QUALIFY count(*) OVER (PARTITION BY register) = 1
