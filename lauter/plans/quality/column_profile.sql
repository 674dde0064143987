SELECT
    run_id, field,
    count(*) AS n_rows,
    count(*) FILTER (content IS NULL) AS n_null,
    count(*) FILTER (trim(content, ' ') = '') AS n_blank,
    count(*) FILTER (contains(content, chr(65533))) AS n_damaged,
    count(DISTINCT content) AS n_distinct,
    min(length(content)) AS min_length,
    max(length(content)) AS max_length
FROM listing_records UNPIVOT INCLUDE NULLS (content FOR field IN (
    id, name, brewery_type, address_1, address_2, address_3, city, state_province, postal_code,
    country, longitude, latitude, phone, website_url, state, street
))
GROUP BY run_id, field
