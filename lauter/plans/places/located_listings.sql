-- The current listings with a usable point, and that point on the unit sphere.
-- uses: current_listings
SELECT *, [
    cos(radians(latitude)) * cos(radians(longitude)),
    cos(radians(latitude)) * sin(radians(longitude)),
    sin(radians(latitude))
] AS direction
FROM current_listings
WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    AND (latitude <> 0 OR longitude <> 0)
