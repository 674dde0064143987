-- uses: rule_previews
SELECT record_no, raw_latitude, raw_longitude, latitude, longitude
FROM rule_previews
