-- uses: rule_previews
SELECT record_no, name, address, city, state, country, has_proper_encoding
FROM rule_previews
