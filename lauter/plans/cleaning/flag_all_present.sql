-- uses: rule_previews
SELECT record_no, raw_latitude, raw_longitude, has_geolocation
FROM rule_previews
