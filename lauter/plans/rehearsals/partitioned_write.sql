-- Without n_files, which depends on the writer.
-- uses: current_listings
SELECT country, state, count(*) AS n_rows, min(id) AS min_id, max(id) AS max_id
FROM current_listings
GROUP BY ALL
