-- The text fields of every element of every readable page.
-- uses: parsed_pages
SELECT
    origin, ingestion_date, run_id, page,
    e ->> 'id' AS id, e ->> 'name' AS name, e ->> 'brewery_type' AS brewery_type,
    e ->> 'address_1' AS address_1, e ->> 'address_2' AS address_2, e ->> 'address_3' AS address_3,
    e ->> 'city' AS city, e ->> 'state_province' AS state_province,
    e ->> 'postal_code' AS postal_code, e ->> 'country' AS country,
    e ->> 'longitude' AS longitude, e ->> 'latitude' AS latitude, e ->> 'phone' AS phone,
    e ->> 'website_url' AS website_url, e ->> 'state' AS state, e ->> 'street' AS street
FROM (SELECT origin, ingestion_date, run_id, page, unnest(elements) AS e FROM parsed_pages)
