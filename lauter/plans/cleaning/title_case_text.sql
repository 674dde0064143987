-- uses: rule_previews
SELECT record_no, raw_country, raw_city, country, city
FROM rule_previews
