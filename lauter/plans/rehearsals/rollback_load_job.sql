-- uses: observations
WITH ages AS (
    SELECT run_id, row_number() OVER (ORDER BY run_id DESC) AS age
    FROM listing_records
    GROUP BY run_id
), offered AS (
    -- Of all runs before the three merges, only a listing's last row was stored.
    SELECT *
    FROM observations
    JOIN ages USING (run_id)
    QUALIFY age = min(age) OVER (PARTITION BY id, least(age, 4))
), writes AS (
    SELECT *
    FROM offered
    QUALIFY hash_merge IS DISTINCT FROM lag(hash_merge) OVER (PARTITION BY id ORDER BY run_id)
), keyless AS (
    SELECT * FROM dimension_rows JOIN ages USING (run_id) WHERE id IS NULL
)
SELECT
    id,
    CASE WHEN later.age IS NULL THEN 'removed' WHEN earlier.age <= 2 THEN 'restored' ELSE 'kept' END
        AS action,
    earlier.hash_merge AS previous_hash,
    later.name, later.state, later.country, later.ingestion_timestamp, later.hash_merge
FROM (SELECT DISTINCT ON (id) * FROM writes ORDER BY age) AS earlier
LEFT JOIN (SELECT DISTINCT ON (id) * FROM writes WHERE age > 2 ORDER BY age) AS later USING (id)
UNION ALL
SELECT id, 'kept', hash_merge, name, state, country, ingestion_timestamp, hash_merge
FROM keyless
WHERE age = 3
UNION ALL
SELECT id, 'removed', hash_merge, NULL, NULL, NULL, NULL, NULL FROM keyless WHERE age <= 2
