SELECT
    ingestion_date, run_id, page,
    make_timestamp(epoch_us(greatest(landed_at, written_at))) AS released_at,
    landed_at > written_at AS is_late
FROM raw_pages
JOIN run_markers USING (ingestion_date, run_id)
WHERE marker = '_SUCCESS'
