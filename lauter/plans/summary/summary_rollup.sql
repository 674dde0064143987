-- uses: location_summary
WITH levels AS (
    SELECT
        CASE grouping(country, state, city)
            WHEN 0 THEN 'city' WHEN 1 THEN 'state' WHEN 3 THEN 'country' ELSE 'total'
        END AS level,
        country, state, city,
        sum(brewery_count)::BIGINT AS brewery_count,
        count(DISTINCT brewery_type) AS n_types
    FROM location_summary
    GROUP BY ROLLUP (country, state, city)
    HAVING count(*) > 0
)
SELECT *, brewery_count / CASE level
    WHEN 'city' THEN sum(brewery_count) OVER (PARTITION BY level, country, state)
    WHEN 'state' THEN sum(brewery_count) OVER (PARTITION BY level, country)
    WHEN 'country' THEN sum(brewery_count) OVER (PARTITION BY level)
END AS share_of_parent
FROM levels
