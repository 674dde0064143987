-- uses: page_profile, json_pages_scan
SELECT run_id, page, count(*) AS n_records, count(DISTINCT id) AS n_ids, false AS quarantined
FROM json_pages_scan
GROUP BY ALL
UNION ALL
SELECT run_id, page, 0, 0, true FROM page_profile WHERE status = 'bad'
