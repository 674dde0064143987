-- uses: dimension_rows
WITH summaries AS (
    SELECT run_id, country, state, city, brewery_type, count(DISTINCT id) AS brewery_count
    FROM dimension_rows
    WHERE has_proper_encoding AND has_address
    GROUP BY ALL
), counted AS (
    SELECT run_id, count(brewery_count) AS total, unnest([
        {
            'check_name': 'non_empty',
            'severity': 'error',
            'violations': (count(brewery_count) = 0)::BIGINT
        },
        ('positive_count', 'error', count(*) FILTER (brewery_count <= 0)),
        ('null_keys', 'warn', count(brewery_count) - count(country || state || brewery_type))
    ], recursive := true)
    FROM (SELECT DISTINCT run_id FROM listing_records)
    LEFT JOIN summaries USING (run_id)
    GROUP BY run_id
)
SELECT *, severity = 'error' AND violations > 0 AS blocks_publish FROM counted
