-- The first successful attempt of the first three, for every logged page.
SELECT
    ingestion_date, run_id, page,
    count(*) FILTER (http_status < 400 AND attempt BETWEEN 1 AND 3) > 0 AS answered,
    first(body ORDER BY attempt) FILTER (http_status < 400 AND attempt BETWEEN 1 AND 3) AS body
FROM api_responses
GROUP BY ingestion_date, run_id, page
