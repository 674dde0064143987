-- uses: curate_job
SELECT id, name, state, country, ingestion_timestamp, hash_merge FROM curate_job
UNION ALL
SELECT id, name, state, country, ingestion_timestamp + INTERVAL 1 DAY, hash_merge
FROM curate_job
WHERE id IS NULL
