-- uses: fetch_attempts
WITH failures AS (
    SELECT
        run_id, http_status, make_timestamp(epoch_us(requested_at)) AS failed_at,
        epoch_us(requested_at)
            - lag(epoch_us(requested_at)) OVER (PARTITION BY run_id ORDER BY requested_at) AS pause
    FROM fetch_attempts
    WHERE failed
), numbered AS (
    SELECT *, count(*) FILTER (pause > 60e6) OVER (PARTITION BY run_id ORDER BY failed_at) AS outage
    FROM failures
)
SELECT
    run_id, min(failed_at) AS started_at, max(failed_at) AS ended_at,
    count(*) AS n_failures, count(*) FILTER (http_status IS NULL) AS n_timeouts
FROM numbered
GROUP BY run_id, outage
