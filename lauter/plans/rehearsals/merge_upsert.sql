-- uses: current_listings, earlier_listings
SELECT * FROM current_listings ANTI JOIN earlier_listings USING (id, hash_merge)
UNION ALL BY NAME
SELECT * FROM earlier_listings SEMI JOIN current_listings USING (id, hash_merge)
UNION ALL BY NAME
SELECT * EXCLUDE (record_no, ingestion_date, run_id, page, loaded_at)
FROM dimension_rows
WHERE id IS NULL AND run_id = (SELECT max(run_id) FROM listing_records)
