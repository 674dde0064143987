-- uses: dimension_rows, earlier_listings
SELECT
    id, record_no,
    CASE
        WHEN record_no IS NULL THEN 'retained'
        WHEN t.id IS NULL THEN 'insert'
        WHEN s.hash_merge <> t.hash_merge THEN 'update'
        ELSE 'unchanged'
    END AS action,
    action = 'update' AND [s.country, s.state] IS DISTINCT FROM [t.country, t.state]
        AS changes_partition
FROM (FROM dimension_rows WHERE run_id = (SELECT max(run_id) FROM listing_records)) AS s
FULL JOIN earlier_listings AS t USING (id)
