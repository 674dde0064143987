-- Every record of the archive, of the landed pages and of the recorded answers, after cleaning.
-- uses: parsed_records
WITH records AS (
    SELECT 'archive' AS origin, * FROM listing_records
    UNION ALL BY NAME
    SELECT * FROM parsed_records
), standard AS (
    SELECT
        origin, record_no, ingestion_date, run_id, page, loaded_at,
        id, brewery_type, postal_code, website_url,
        trim(name, ' ') AS name,
        concat_ws(', ', coalesce(address_1, street), address_2, address_3) AS address,
        regexp_replace(phone, '[^0-9+]', '', 'g') AS phone,
        [
            array_to_string(
                [upper(word[1]) || lower(word[2:]) FOR word IN string_split(trim(place, ' '), ' ')],
                ' '
            )
            FOR place IN [city, coalesce(state_province, state), country]
        ] AS places,
        [
            CASE
                WHEN abs(x) < 1e-7 THEN 0
                WHEN abs(x) < 1e15 THEN round(x::VARCHAR::DECIMAL(38, 23), 6)::VARCHAR::DOUBLE
                ELSE x
            END
            FOR x IN [try_cast(latitude AS DOUBLE), try_cast(longitude AS DOUBLE)]
        ] AS point
    FROM records
), flagged AS (
    SELECT
        * EXCLUDE (places, point),
        places[1] AS city, places[2] AS state, places[3] AS country,
        point[1] AS latitude, point[2] AS longitude,
        NOT contains(concat(name, address, city, state, country), chr(65533))
            AS has_proper_encoding,
        latitude IS NOT NULL AND longitude IS NOT NULL AS has_geolocation,
        address IS NOT NULL AS has_address,
        website_url IS NOT NULL AS has_website,
        [
            CASE
                WHEN isnan(x) THEN 'NaN'
                WHEN isinf(x) THEN if(x < 0, '-Infinity', 'Infinity')
                WHEN x IS NULL OR x = 0 OR abs(x) >= 1e-3 AND abs(x) < 1e7 THEN x::VARCHAR
                ELSE regexp_replace(
                    list_filter(
                        [printf('%.' || digits || 'e', x) FOR digits IN range(1, 17)],
                        lambda printed: printed::DOUBLE = x
                    )[1],
                    'e\+?(-?)0*', 'E\1'
                )
            END
            FOR x IN point
        ] AS printed_point
    FROM standard
)
SELECT
    *,
    sha256(concat(
        name, '||', brewery_type, '||', address, '||', postal_code, '||', city, '||', state, '||',
        country, '||', printed_point[1], '||', printed_point[2], '||', phone, '||', website_url,
        '||', has_proper_encoding, '||', has_geolocation, '||', has_address, '||', has_website
    )) AS hash_merge
FROM flagged
