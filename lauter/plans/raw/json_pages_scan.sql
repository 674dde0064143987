-- uses: parsed_records
SELECT * EXCLUDE (origin, ingestion_date)
    REPLACE (try_cast(longitude AS DOUBLE) AS longitude, try_cast(latitude AS DOUBLE) AS latitude)
FROM parsed_records
WHERE origin = 'landed'
