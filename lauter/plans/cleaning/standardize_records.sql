-- uses: cleaned_records
SELECT
    record_no, id, name, brewery_type, address, postal_code, city, state, country,
    latitude, longitude, phone, website_url
FROM cleaned_records
WHERE origin = 'archive'
