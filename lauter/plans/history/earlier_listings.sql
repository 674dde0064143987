-- The current listings as they stood before the newest run.
-- uses: observations
SELECT * EXCLUDE (record_no, ingestion_date, run_id, page, loaded_at, observation_no)
FROM observations
WHERE run_id < (SELECT max(run_id) FROM listing_records)
QUALIFY run_id = max(run_id) OVER (PARTITION BY id)
