-- uses: rule_previews
SELECT record_no, raw_address_1, raw_street, raw_address_2, raw_address_3, address
FROM rule_previews
