-- uses: observations
SELECT
    id, row_number() OVER listing AS version,
    run_id AS valid_from_run, lead(run_id) OVER listing AS valid_to_run,
    valid_to_run IS NULL AS is_current,
    name, brewery_type, address, city, state, country, hash_merge
FROM (
    FROM observations
    QUALIFY hash_merge IS DISTINCT FROM lag(hash_merge) OVER (PARTITION BY id ORDER BY run_id)
)
WINDOW listing AS (PARTITION BY id ORDER BY run_id)
