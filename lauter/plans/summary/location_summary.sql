-- Without last_update, which is the time of the query.
-- uses: filter_by_flags
SELECT country, state, city, brewery_type, count(DISTINCT id) AS brewery_count
FROM filter_by_flags
GROUP BY ALL
