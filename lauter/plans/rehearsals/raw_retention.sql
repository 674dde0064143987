SELECT
    * EXCLUDE (n_bytes),
    max(ingestion_date) OVER () - ingestion_date > 30 AS expired,
    if(expired, 0, pages_before) AS pages_after,
    if(expired, 0, markers_before) AS markers_after,
    if(expired, n_bytes, 0) AS bytes_freed
FROM (
    SELECT
        ingestion_date, count(body) AS pages_before, count(marker) AS markers_before,
        coalesce(sum(octet_length(body)), 0)::BIGINT AS n_bytes
    FROM (SELECT * FROM raw_pages UNION ALL BY NAME SELECT * FROM run_markers)
    GROUP BY ingestion_date
)
