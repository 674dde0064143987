-- uses: dimension_rows
SELECT
    run_id, id, count(*) AS n_records, count(DISTINCT hash_merge) AS n_versions,
    min(page) AS first_page, max(page) AS last_page
FROM dimension_rows
GROUP BY run_id, id
HAVING count(*) > 1
