-- uses: located_listings
WITH distances AS (
    SELECT
        a.id, b.id AS nearest_id,
        2 * 6371 * asin(least(1, list_distance(a.direction, b.direction) / 2)) AS distance_km
    FROM located_listings AS a
    JOIN located_listings AS b
        ON b.latitude BETWEEN a.latitude - 0.23 AND a.latitude + 0.23 AND a.id <> b.id
), nearest AS (
    SELECT DISTINCT ON (id) *
    FROM distances
    WHERE round(distance_km * 1e6) <= 25e6
    ORDER BY round(distance_km * 1e6), nearest_id
)
SELECT id, nearest_id, distance_km FROM located_listings LEFT JOIN nearest USING (id)
