-- uses: mergeable_rows, latest_run_per_day, current_listings
WITH changes AS (
    SELECT * EXCLUDE (run_id)
    FROM mergeable_rows
    ANTI JOIN current_listings USING (id, hash_merge)
    WHERE run_id = (SELECT arg_max(run_id, ingestion_date) FROM latest_run_per_day)
)
SELECT * FROM current_listings ANTI JOIN changes USING (id)
UNION ALL BY NAME
SELECT * FROM changes
