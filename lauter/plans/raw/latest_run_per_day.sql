-- uses: committed_runs, day_pointers
SELECT
    ingestion_date,
    coalesce(max(day_pointers.run_id), max(committed_runs.run_id)) AS run_id,
    if(count(day_pointers.run_id) > 0, 'pointer', 'fallback') AS chosen_by
FROM committed_runs
LEFT JOIN day_pointers USING (ingestion_date, run_id)
GROUP BY ingestion_date
