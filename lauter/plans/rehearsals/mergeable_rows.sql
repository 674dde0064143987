-- The dimension rows of the landed and recorded runs that are readable and pass all checks.
-- uses: batch_checks, page_profile
SELECT * EXCLUDE (origin, record_no, ingestion_date, page, loaded_at, end_page)
FROM storable_records
LEFT JOIN (SELECT run_id, end_page FROM recorded_outcomes) USING (run_id)
WHERE origin <> 'archive' AND (end_page IS NULL OR page < end_page)
    AND run_id NOT IN (SELECT run_id FROM batch_checks WHERE NOT passed)
    AND run_id NOT IN (SELECT run_id FROM page_profile WHERE status = 'bad')
