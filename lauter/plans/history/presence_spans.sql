-- uses: committed_history
WITH seen AS (
    SELECT *, run_no - row_number() OVER (PARTITION BY id ORDER BY run_no) AS absences
    FROM (SELECT DISTINCT id, run_id FROM listing_records WHERE id IS NOT NULL)
    JOIN committed_history USING (run_id)
), spans AS (
    SELECT
        id, row_number() OVER (PARTITION BY id ORDER BY absences) AS span,
        min(run_id) AS first_run_id, max(run_id) AS last_run_id, count(*) AS n_runs,
        max(run_no) + 1 AS run_no
    FROM seen
    GROUP BY id, absences
)
SELECT
    id, span, first_run_id, last_run_id, n_runs, run_id AS missing_from_run,
    CASE
        WHEN run_id IS NULL THEN 'present'
        WHEN span < max(span) OVER (PARTITION BY id) THEN 'returned'
        ELSE 'vanished'
    END AS outcome
FROM spans
LEFT JOIN committed_history USING (run_no)
