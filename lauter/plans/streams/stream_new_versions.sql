-- Without record_no and run_id, which depend on the order of arrival.
-- uses: dimension_rows
SELECT DISTINCT id, hash_merge FROM dimension_rows WHERE id IS NOT NULL
