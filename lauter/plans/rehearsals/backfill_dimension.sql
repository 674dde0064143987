-- uses: dimension_rows, latest_run_per_day, check_batch_gates
WITH writes AS (
    SELECT *
    FROM dimension_rows
    WHERE run_id IN (SELECT run_id FROM latest_run_per_day)
        AND run_id NOT IN (SELECT run_id FROM check_batch_gates WHERE NOT passed)
    QUALIFY id IS NULL
        OR hash_merge IS DISTINCT FROM lag(hash_merge) OVER (PARTITION BY id ORDER BY run_id)
)
SELECT * EXCLUDE (record_no, ingestion_date, run_id, page, loaded_at)
FROM writes
QUALIFY id IS NULL OR run_id = max(run_id) OVER (PARTITION BY id)
