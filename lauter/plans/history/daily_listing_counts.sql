-- uses: dimension_rows
SELECT as_of_date, country, brewery_type, count(*) AS brewery_count
FROM (
    SELECT *
    FROM (
        SELECT DISTINCT make_timestamp(epoch_us(requested_at))::DATE AS as_of_date
        FROM load_requests
    )
    JOIN dimension_rows ON ingestion_date <= as_of_date
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY as_of_date, id ORDER BY run_id DESC, record_no DESC) = 1
)
WHERE has_proper_encoding AND has_address
GROUP BY ALL
