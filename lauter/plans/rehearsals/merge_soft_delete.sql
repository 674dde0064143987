-- uses: merge_upsert
SELECT
    merge_upsert.*,
    last_seen = newest AS is_active,
    if(is_active, NULL, newest) AS removed_in_run
FROM merge_upsert
JOIN (
    SELECT id, max(run_id) AS last_seen, max(max(run_id)) OVER () AS newest
    FROM listing_records
    GROUP BY id
) USING (id)
