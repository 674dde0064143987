-- uses: recorded_outcomes
SELECT * EXCLUDE (end_page) FROM recorded_outcomes
