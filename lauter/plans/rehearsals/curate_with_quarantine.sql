-- uses: dimension_rows
SELECT record_no, run_id, id, CASE
    WHEN id IS NULL THEN 'null_id'
    WHEN record_no < max(record_no) OVER (PARTITION BY run_id, id) THEN 'superseded'
    WHEN NOT has_proper_encoding THEN 'bad_encoding'
    ELSE 'accepted'
END AS disposition
FROM dimension_rows
