-- uses: dimension_rows
SELECT
    run_id, country, state, count(*) AS total,
    count(*) FILTER (NOT has_geolocation) / total AS no_geolocation_ratio,
    count(*) FILTER (NOT has_website) / total AS no_website_ratio,
    count(*) FILTER (NOT has_proper_encoding) / total AS bad_encoding_ratio,
    count(*) FILTER (address = '') / total AS no_address_ratio,
    (no_geolocation_ratio > 0.40)::BIGINT + (no_website_ratio > 0.60)::BIGINT
        + (bad_encoding_ratio > 0.01)::BIGINT + (no_address_ratio > 0.05)::BIGINT AS n_breaches
FROM dimension_rows
GROUP BY run_id, country, state
