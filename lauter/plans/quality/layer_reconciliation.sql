-- uses: dimension_rows, location_summary
WITH fates AS (
    SELECT country, CASE
        WHEN id IS NULL THEN 'null_id'
        WHEN row_number() OVER (PARTITION BY id ORDER BY run_id DESC, record_no DESC) > 1
            THEN 'superseded'
        WHEN has_proper_encoding AND has_address THEN 'counted'
        ELSE 'filtered'
    END AS fate
    FROM dimension_rows
)
SELECT
    country,
    count(fate) AS raw_records,
    count(*) FILTER (fate = 'null_id') AS n_null_id,
    count(*) FILTER (fate = 'superseded') AS n_superseded,
    count(*) FILTER (fate = 'filtered') AS n_filtered,
    count(*) FILTER (fate = 'counted') AS n_counted,
    count(brewery_count) AS summary_groups,
    coalesce(sum(brewery_count), 0)::BIGINT AS summary_total
FROM (SELECT * FROM fates UNION ALL BY NAME SELECT country, brewery_count FROM location_summary)
GROUP BY country
