-- uses: observations
SELECT
    earlier.country AS from_country, earlier.state AS from_state,
    later.country AS to_country, later.state AS to_state,
    count(*) AS n_moves, count(DISTINCT id) AS n_listings, max(later.run_id) AS last_run_id
FROM observations AS earlier
JOIN observations AS later USING (id)
WHERE later.observation_no = earlier.observation_no + 1
    AND [earlier.country, earlier.state] IS DISTINCT FROM [later.country, later.state]
GROUP BY ALL
