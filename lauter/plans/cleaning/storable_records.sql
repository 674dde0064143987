-- Cleaned records of every origin, as a partitioned table would hold them.
-- uses: cleaned_records
SELECT
    * EXCLUDE (printed_point) REPLACE (nullif(country, '') AS country, nullif(state, '') AS state),
    ingestion_date::TIMESTAMP AS ingestion_timestamp
FROM cleaned_records
