-- uses: rule_previews
SELECT record_no, raw_state_province, raw_state, raw_address_1, raw_street, state, address
FROM rule_previews
