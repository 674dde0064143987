-- uses: rule_previews
SELECT record_no, raw_name, name
FROM rule_previews
