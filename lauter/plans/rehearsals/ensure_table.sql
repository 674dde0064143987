-- uses: location_summary
SELECT
    'dimension' AS table_role, 'EXTERNAL' AS table_type, 'incremental' AS load_type,
    'daily' AS update_frequency,
    count(DISTINCT [country, state]) AS n_partitions, count(*) AS table_rows
FROM current_listings
UNION ALL
SELECT 'summary', 'EXTERNAL', 'full refresh', 'daily', least(count(*), 1), count(*)
FROM location_summary
