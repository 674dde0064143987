-- uses: location_summary
SELECT
    *,
    row_number() OVER (PARTITION BY country, state ORDER BY brewery_count DESC, city) AS city_rank
FROM (
    SELECT
        country, state, city, sum(s.brewery_count)::BIGINT AS brewery_count,
        sum(s.brewery_count) / sum(sum(s.brewery_count)) OVER (PARTITION BY country, state)
            AS share_of_state
    FROM location_summary AS s
    GROUP BY country, state, city
)
WHERE city <> ''
QUALIFY city_rank <= 5
