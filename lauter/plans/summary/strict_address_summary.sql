-- uses: current_listings
SELECT
    country, state, city, brewery_type,
    count(*) FILTER (address <> '') AS brewery_count,
    count(*) FILTER (address = '') AS excluded_count
FROM current_listings
WHERE has_proper_encoding
GROUP BY ALL
