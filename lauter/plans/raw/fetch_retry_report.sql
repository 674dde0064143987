-- uses: fetch_attempts
SELECT
    run_id,
    count(DISTINCT page) AS n_pages,
    count(*) AS attempts,
    count(*) FILTER (failed) AS failed_attempts,
    count(*) FILTER (http_status IS NULL) AS timeouts,
    count(DISTINCT page) FILTER (first_failed AND NOT failed AND attempt IN (2, 3))
        AS recovered_pages,
    n_pages - count(DISTINCT page) FILTER (NOT failed AND attempt IN (1, 2, 3)) AS lost_pages,
    sum(elapsed_ms)::BIGINT AS total_elapsed_ms
FROM (
    SELECT *, bool_or(failed AND attempt = 1) OVER (PARTITION BY run_id, page) AS first_failed
    FROM fetch_attempts
)
GROUP BY run_id
