-- uses: folded_listings
SELECT
    country, state, city, count(*) AS n_listings,
    count(*) OVER variants AS n_variants,
    first(city) OVER (variants ORDER BY count(*) DESC, city) AS canonical_city
FROM folded_listings
WHERE folded_city <> ''
GROUP BY country, state, city, folded_city
WINDOW variants AS (PARTITION BY country, state, folded_city)
