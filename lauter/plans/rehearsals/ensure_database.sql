-- uses: location_summary
SELECT 'curated' AS layer, 'listings' AS table_name, count(*) AS table_rows FROM current_listings
UNION ALL
SELECT 'summary', 'location_counts', count(*) FROM location_summary
