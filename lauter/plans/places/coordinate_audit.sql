-- uses: located_listings
WITH centres AS (
    SELECT
        country, state, city,
        radians(list_sort(list(latitude))[(count(*) + 1) // 2]) AS north,
        radians(list_sort(list(longitude))[(count(*) + 1) // 2]) AS east
    FROM located_listings
    GROUP BY ALL
    HAVING count(*) >= 5
), measured AS (
    SELECT id, CASE WHEN north IS NOT NULL THEN 2 * 6371 * asin(least(1, list_distance(
        direction, [cos(north) * cos(east), cos(north) * sin(east), sin(north)]
    ) / 2)) END AS distance_km
    FROM located_listings
    LEFT JOIN centres USING (country, state, city)
)
SELECT id, CASE
    WHEN NOT has_geolocation THEN 'missing'
    WHEN latitude = 0 AND longitude = 0 THEN 'zero'
    WHEN measured.id IS NULL THEN 'out_of_range'
    WHEN distance_km IS NULL THEN 'unchecked'
    WHEN distance_km > 100 THEN 'far'
    ELSE 'ok'
END AS verdict, distance_km
FROM current_listings
LEFT JOIN measured USING (id)
