-- uses: observations
WITH cells AS (
    SELECT id, run_id, observation_no, hash_merge, column_name, content
    FROM (
        SELECT * REPLACE (printed_point[1] AS latitude, printed_point[2] AS longitude)
        FROM observations
        JOIN (SELECT record_no, printed_point FROM cleaned_records) USING (record_no)
    ) UNPIVOT INCLUDE NULLS (content FOR column_name IN (
        name, brewery_type, address, postal_code, city, state, country, latitude, longitude,
        phone, website_url
    ))
)
SELECT
    id, later.run_id, column_name, earlier.run_id AS previous_run_id,
    earlier.content AS old_value, later.content AS new_value,
    earlier.hash_merge <> later.hash_merge AS hash_changed
FROM cells AS earlier
JOIN cells AS later USING (id, column_name)
WHERE later.observation_no = earlier.observation_no + 1
    AND earlier.content IS DISTINCT FROM later.content
