-- uses: rule_previews
SELECT record_no, raw_phone, phone
FROM rule_previews
