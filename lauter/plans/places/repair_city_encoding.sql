-- uses: current_listings
WITH sound AS (
    SELECT country, state, city, count(*) AS n_listings
    FROM current_listings
    WHERE NOT contains(city, chr(65533))
    GROUP BY ALL
)
SELECT
    d.id, d.city,
    first(s.city ORDER BY n_listings DESC, s.city) AS repaired_city,
    count(s.city) AS n_candidates
FROM (FROM current_listings WHERE contains(city, chr(65533))) AS d
LEFT JOIN sound AS s
    ON s.country IS NOT DISTINCT FROM d.country AND s.state IS NOT DISTINCT FROM d.state
    AND s.city LIKE replace(regexp_replace(d.city, '[%_!]', '!\0', 'g'), chr(65533), '_') ESCAPE '!'
GROUP BY ALL
