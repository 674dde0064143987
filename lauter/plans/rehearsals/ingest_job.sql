-- uses: recorded_outcomes, finished_days
SELECT
    ingestion_date, run_id,
    if(skipped, 'skipped', status) AS status,
    if(skipped, 0, total_pages) AS total_pages,
    if(skipped, 0, total_records) AS total_records
FROM (
    SELECT *, ingestion_date IN (SELECT ingestion_date FROM finished_days)
        OR run_id > min(run_id) FILTER (status = 'committed') OVER (PARTITION BY ingestion_date)
        AS skipped
    FROM recorded_outcomes
)
