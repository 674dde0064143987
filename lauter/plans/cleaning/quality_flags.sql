-- uses: dimension_rows
SELECT record_no, run_id, id, has_proper_encoding, has_geolocation, has_address, has_website
FROM dimension_rows
