-- uses: committed_runs, day_pointers, finished_days
WITH days AS (
    SELECT
        ingestion_date,
        coalesce(commits, []) AS committed,
        day_pointers.run_id AS pointer,
        ingestion_date IN (SELECT ingestion_date FROM finished_days) AS done
    FROM (SELECT DISTINCT ingestion_date FROM run_markers)
    LEFT JOIN (SELECT ingestion_date, list(run_id) AS commits FROM committed_runs GROUP BY ALL)
        USING (ingestion_date)
    LEFT JOIN day_pointers USING (ingestion_date)
), findings AS (
    SELECT ingestion_date, unnest([
        if(done AND committed = [], 'stuck_day', NULL),
        if(NOT done AND committed <> [], 'unmarked_day', NULL),
        if(pointer IS NULL AND committed <> [], 'no_pointer', NULL),
        if(NOT list_contains(committed, pointer), 'dangling_pointer', NULL),
        if(pointer IN committed AND pointer < list_max(committed), 'stale_pointer', NULL)
    ]) AS issue, len(committed) AS committed_runs
    FROM days
)
SELECT * FROM findings WHERE issue IS NOT NULL
