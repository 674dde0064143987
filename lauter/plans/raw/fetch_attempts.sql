-- The request log without repeated rows.
SELECT DISTINCT * EXCLUDE (body), http_status IS NULL OR http_status >= 400 AS failed
FROM api_responses
