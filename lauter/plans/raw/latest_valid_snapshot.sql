-- uses: latest_run_per_day, json_pages_scan, page_profile
SELECT newest.ingestion_date, json_pages_scan.*
FROM (SELECT * FROM latest_run_per_day ORDER BY ingestion_date DESC LIMIT 1) AS newest
JOIN json_pages_scan USING (run_id)
WHERE run_id NOT IN (SELECT run_id FROM page_profile WHERE status = 'bad')
