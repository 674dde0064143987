-- uses: observations
WITH stays AS (
    SELECT id, run_id, ingestion_date, brewery_type
    FROM observations
    WHERE brewery_type <> ''
    QUALIFY brewery_type IS DISTINCT FROM lag(brewery_type) OVER (PARTITION BY id ORDER BY run_id)
), steps AS (
    SELECT
        brewery_type AS from_type,
        lead(brewery_type) OVER listing AS to_type,
        lead(ingestion_date) OVER listing - ingestion_date AS duration
    FROM stays
    WINDOW listing AS (PARTITION BY id ORDER BY run_id)
)
SELECT
    from_type, to_type, count(*) AS n_transitions, avg(duration) AS mean_days,
    count(*) / sum(count(*)) OVER (PARTITION BY from_type) AS "share"
FROM steps
WHERE to_type IS NOT NULL
GROUP BY from_type, to_type
