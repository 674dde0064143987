-- The six checks of every run, whether it is archived, landed or only recorded.
-- uses: storable_records, recorded_outcomes
WITH batches AS (
    SELECT *, count(*) OVER (PARTITION BY origin, run_id, id) AS copies
    FROM storable_records
    LEFT JOIN (SELECT run_id, end_page FROM recorded_outcomes) USING (run_id)
    WHERE end_page IS NULL OR page < end_page
), counted AS (
    SELECT origin, run_id, count(*) AS total, unnest([
        {'check_name': 'non_empty', 'violations': 0, 'threshold': NULL::DOUBLE},
        ('unique_id', count(DISTINCT [id]) FILTER (copies > 1), NULL),
        ('has_geolocation', count(*) FILTER (NOT has_geolocation), 0.40),
        ('has_address', count(*) FILTER (NOT has_address), 0.05),
        ('has_website', count(*) FILTER (NOT has_website), 0.60),
        ('has_proper_encoding', count(*) FILTER (NOT has_proper_encoding), 0.01)
    ], recursive := true)
    FROM batches
    GROUP BY origin, run_id
)
SELECT
    *,
    if(threshold IS NULL, NULL, violations / total) AS ratio,
    coalesce(ratio <= threshold, violations = 0) AS passed
FROM counted
