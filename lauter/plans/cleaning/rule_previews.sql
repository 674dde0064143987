-- Every record's raw fields beside its cleaned ones. Each preview shows some of these columns.
-- uses: cleaned_records
SELECT
    cleaned.*,
    COLUMNS(sent.*) AS 'raw_\0',
    cleaned.ingestion_date::TIMESTAMP AS ingestion_timestamp
FROM cleaned_records AS cleaned
JOIN listing_records AS sent ON sent.record_no = cleaned.record_no
