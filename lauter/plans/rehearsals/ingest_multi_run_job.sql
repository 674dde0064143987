-- uses: recorded_outcomes
SELECT
    * EXCLUDE (end_page),
    run_id IS NOT DISTINCT FROM
        max(run_id) FILTER (status = 'committed') OVER (PARTITION BY ingestion_date) AS is_latest
FROM recorded_outcomes
