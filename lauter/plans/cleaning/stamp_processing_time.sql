-- Without ingestion_timestamp, which depends on the clock.
SELECT record_no, ingestion_date
FROM listing_records
