-- uses: finished_days
SELECT
    make_timestamp(epoch_us(requested_at))::DATE AS ingestion_date,
    count(*) AS n_requests,
    make_timestamp(epoch_us(min(requested_at))) AS first_requested_at
FROM load_requests
WHERE ingestion_date NOT IN (SELECT ingestion_date FROM finished_days)
GROUP BY ALL
