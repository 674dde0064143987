-- uses: observations, committed_history
WITH seen AS (
    SELECT id, run_no, hash_merge FROM observations JOIN committed_history USING (run_id)
), compared AS (
    SELECT *
    FROM seen
    FULL JOIN (SELECT id, run_no + 1 AS run_no, hash_merge AS old_hash FROM seen) USING (id, run_no)
)
SELECT
    run_id,
    lag(run_id) OVER (ORDER BY run_id) AS previous_run_id,
    count(id) FILTER (old_hash IS NULL) AS n_added,
    count(id) FILTER (hash_merge IS NULL) AS n_removed,
    count(id) FILTER (hash_merge <> old_hash) AS n_changed,
    count(id) FILTER (hash_merge = old_hash) AS n_unchanged
FROM committed_history
LEFT JOIN compared USING (run_no)
GROUP BY run_id
