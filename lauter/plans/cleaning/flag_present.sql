-- uses: rule_previews
SELECT record_no, website_url, address, has_website, has_address
FROM rule_previews
