-- uses: current_listings
SELECT
    id, name, country, brewery_type,
    count(*) OVER stratum AS stratum_size,
    stratum_size / least(stratum_size, 20) AS weight
FROM current_listings
WINDOW stratum AS (PARTITION BY country, brewery_type)
QUALIFY row_number() OVER (stratum ORDER BY sha256(id)) <= 20
