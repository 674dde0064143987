-- With a minimum of 500 records, and an empty address as a missing one that 10% may have.
-- uses: storable_records, recorded_outcomes, finished_days, latest_run_per_day, page_profile
WITH outcomes AS (
    SELECT *, status IN ('committed', 'low_volume') AND total_records >= 500 AS sound
    FROM recorded_outcomes
), loads AS (
    SELECT *, coalesce(
        ingestion_date IN (SELECT ingestion_date FROM finished_days)
            OR run_id > min(run_id) FILTER (sound) OVER (PARTITION BY ingestion_date),
        false
    ) AS skipped
    FROM outcomes
), valid_runs AS (
    SELECT 'landed' AS origin, ingestion_date, run_id, '' AS valid_since FROM latest_run_per_day
    UNION ALL
    SELECT 'recorded', ingestion_date, run_id, run_id FROM loads WHERE sound AND NOT skipped
), merges AS (
    SELECT
        loads.run_id AS load_id,
        last(v.run_id ORDER BY v.ingestion_date, valid_since) AS run_id
    FROM loads
    JOIN valid_runs AS v ON valid_since <= loads.run_id
    WHERE sound OR skipped
    GROUP BY load_id
), snapshots AS (
    -- The flag follows from the address, so the usual fingerprints tell the same changes.
    SELECT records.* REPLACE (address <> '' AS has_address)
    FROM storable_records AS records
    JOIN valid_runs USING (origin, run_id)
    LEFT JOIN recorded_outcomes USING (run_id)
    WHERE (end_page IS NULL OR page < end_page)
        AND run_id NOT IN (SELECT run_id FROM page_profile WHERE status = 'bad')
), passed AS (
    SELECT run_id
    FROM snapshots
    GROUP BY run_id
    HAVING count(*) = count(DISTINCT [id])
        AND count(*) FILTER (NOT has_geolocation) / count(*) <= 0.40
        AND count(*) FILTER (NOT has_address) / count(*) <= 0.10
        AND count(*) FILTER (NOT has_website) / count(*) <= 0.60
        AND count(*) FILTER (NOT has_proper_encoding) / count(*) <= 0.01
), writes AS (
    SELECT *
    FROM merges
    JOIN passed USING (run_id)
    JOIN snapshots USING (run_id)
    QUALIFY id IS NULL
        OR hash_merge IS DISTINCT FROM lag(hash_merge) OVER (PARTITION BY id ORDER BY load_id)
), dimensions AS (
    SELECT merges.load_id, writes.* EXCLUDE (load_id)
    FROM merges
    JOIN writes ON writes.load_id <= merges.load_id
    QUALIFY id IS NULL
        OR writes.load_id = max(writes.load_id) OVER (PARTITION BY merges.load_id, id)
), summaries AS (
    SELECT load_id, country, state, count(DISTINCT id) AS brewery_count
    FROM dimensions
    WHERE has_proper_encoding AND has_address
    GROUP BY load_id, country, state, city, brewery_type
    QUALIFY min(brewery_count) OVER (PARTITION BY load_id) > 0
), delivered AS (
    SELECT id
    FROM snapshots
    WHERE id IS NOT NULL
        AND run_id = (SELECT last(run_id ORDER BY ingestion_date, valid_since) FROM valid_runs)
)
SELECT
    country, state,
    count(hash_merge) AS n_rows,
    count(hash_merge) - count(id) AS n_null_id,
    count(*) FILTER (NOT has_proper_encoding OR NOT has_address) AS n_filtered,
    count(id) FILTER (id NOT IN (SELECT id FROM delivered)) AS n_vanished,
    max(ingestion_timestamp) AS last_changed,
    count(brewery_count) AS summary_groups,
    coalesce(sum(brewery_count), 0)::BIGINT AS summary_total
FROM (
    (SELECT * FROM dimensions QUALIFY load_id = max(load_id) OVER ())
    UNION ALL BY NAME
    (SELECT * FROM summaries QUALIFY load_id = max(load_id) OVER ())
)
GROUP BY country, state
HAVING n_rows > 0
