-- uses: dimension_rows
SELECT country, state, city, brewery_type, count(DISTINCT id) AS brewery_count
FROM dimension_rows
GROUP BY ALL
