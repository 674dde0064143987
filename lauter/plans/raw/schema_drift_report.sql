-- uses: parsed_pages
WITH objects AS (
    SELECT *, [
        'id', 'name', 'brewery_type', 'address_1', 'address_2', 'address_3', 'city',
        'state_province', 'postal_code', 'country', 'longitude', 'latitude', 'phone',
        'website_url', 'state', 'street'
    ] AS source_fields
    FROM (SELECT run_id, unnest(elements) AS e FROM parsed_pages WHERE origin = 'landed')
    WHERE json_type(e) = 'OBJECT'
), fields AS (
    SELECT *, unnest(list_distinct(json_keys(e) || source_fields)) AS field FROM objects
)
SELECT
    run_id, field,
    CASE coalesce(json_type(e, '/' || replace(replace(field, '~', '~0'), '/', '~1')), 'ABSENT')
        WHEN 'ABSENT' THEN 'absent'
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'BOOLEAN' THEN 'boolean'
        WHEN 'NULL' THEN 'null'
        WHEN 'ARRAY' THEN 'array'
        WHEN 'OBJECT' THEN 'object'
        ELSE 'number'
    END AS json_type,
    list_contains(source_fields, field) AS expected,
    count(*) AS n_records
FROM fields
GROUP BY ALL
