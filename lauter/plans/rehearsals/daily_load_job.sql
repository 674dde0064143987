-- Without last_update, which is the time of the load.
-- uses: ingest_job, mergeable_rows, latest_run_per_day
WITH valid_runs AS (
    SELECT ingestion_date, run_id, '' AS valid_since FROM latest_run_per_day
    UNION ALL
    SELECT ingestion_date, run_id, run_id FROM ingest_job WHERE status = 'committed'
), merges AS (
    SELECT
        loads.run_id AS load_id,
        last(v.run_id ORDER BY v.ingestion_date, valid_since) AS run_id
    FROM ingest_job AS loads
    JOIN valid_runs AS v ON valid_since <= loads.run_id
    WHERE status IN ('committed', 'skipped')
    GROUP BY load_id
), writes AS (
    SELECT *
    FROM merges
    JOIN mergeable_rows USING (run_id)
    QUALIFY id IS NULL
        OR hash_merge IS DISTINCT FROM lag(hash_merge) OVER (PARTITION BY id ORDER BY load_id)
), dimensions AS (
    SELECT merges.load_id, writes.* EXCLUDE (load_id)
    FROM merges
    JOIN writes ON writes.load_id <= merges.load_id
    QUALIFY id IS NULL
        OR writes.load_id = max(writes.load_id) OVER (PARTITION BY merges.load_id, id)
), summaries AS (
    SELECT load_id, country, state, city, brewery_type, count(DISTINCT id) AS brewery_count
    FROM dimensions
    WHERE has_proper_encoding AND has_address
    GROUP BY load_id, country, state, city, brewery_type
    QUALIFY min(brewery_count) OVER (PARTITION BY load_id) > 0
)
SELECT * EXCLUDE (load_id) FROM summaries QUALIFY load_id = max(load_id) OVER ()
