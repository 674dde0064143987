SELECT run_id, count(*) AS total_records, if(count(*) < 5000, 'low_volume', 'ok') AS verdict
FROM listing_records
GROUP BY run_id
