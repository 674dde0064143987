-- uses: current_listings
SELECT
    regexp_extract(lower(trim(website_url, ' ')), '^(https?://)?(www\.)?([^/?#:]*)', 3) AS host,
    count(*) AS n_listings,
    count(DISTINCT [country, state, city]) AS n_cities,
    count(DISTINCT country) AS n_countries
FROM current_listings
WHERE contains(host, '.')
GROUP BY host
HAVING count(*) > 1
