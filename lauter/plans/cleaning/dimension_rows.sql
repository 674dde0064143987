-- The dimension row of every archived record, with its run, page and number.
-- uses: storable_records
SELECT * EXCLUDE (origin) FROM storable_records WHERE origin = 'archive'
