-- uses: located_listings
WITH lacking AS (
    SELECT * FROM current_listings ANTI JOIN located_listings USING (id)
), offers AS (
    SELECT l.id, 1 AS choice, 'postal' AS filled_from, d.latitude, d.longitude
    FROM lacking AS l
    JOIN located_listings AS d
        ON d.country = nullif(l.country, '')
        AND split_part(d.postal_code, '-', 1) = nullif(split_part(l.postal_code, '-', 1), '')
    UNION ALL
    SELECT l.id, 2, 'city', d.latitude, d.longitude
    FROM lacking AS l
    JOIN located_listings AS d USING (country, state, city)
    WHERE city <> ''
    UNION ALL
    SELECT id, 3, 'none', NULL, NULL FROM lacking
)
SELECT
    id, filled_from, count(o.latitude) AS n_donors,
    list_sort(list(o.latitude))[(count(*) + 1) // 2] AS latitude,
    list_sort(list(o.longitude))[(count(*) + 1) // 2] AS longitude
FROM offers AS o
GROUP BY id, choice, filled_from
QUALIFY choice = min(choice) OVER (PARTITION BY id)
