-- uses: batch_checks
SELECT * EXCLUDE (origin) FROM batch_checks WHERE origin = 'archive'
