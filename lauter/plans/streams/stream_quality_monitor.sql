-- uses: dimension_rows
SELECT
    time_bucket(INTERVAL 10 MINUTE, make_timestamp(epoch_us(loaded_at))) AS window_start,
    run_id,
    count(*) AS total,
    count(*) FILTER (NOT has_geolocation) AS no_geolocation,
    count(*) FILTER (NOT has_website) AS no_website,
    count(*) FILTER (NOT has_proper_encoding) AS bad_encoding,
    no_geolocation / total > 0.40 OR no_website / total > 0.60 OR bad_encoding / total > 0.01
        AS alert
FROM dimension_rows
GROUP BY window_start, run_id
