-- uses: located_listings
WITH RECURSIVE dense AS (
    SELECT
        floor(latitude::DECIMAL(9, 6) * 10)::BIGINT AS cell_row,
        floor(if(longitude = 180, -180, longitude)::DECIMAL(9, 6) * 10)::BIGINT AS cell_col,
        count(*) AS n_listings
    FROM located_listings
    GROUP BY ALL
    HAVING count(*) >= 3
), reached (cell_row, cell_col, n_listings, to_row, to_col, to_listings) AS (
    SELECT *, * FROM dense
    UNION
    SELECT r.cell_row, r.cell_col, r.n_listings, d.*
    FROM reached AS r
    JOIN dense AS d ON abs(d.cell_row - to_row) <= 1 AND abs(d.cell_col - to_col) IN (0, 1, 3599)
)
SELECT
    cell_row, cell_col, n_listings,
    min([to_row, to_col])[1] AS hotspot_row, min([to_row, to_col])[2] AS hotspot_col,
    count(*) AS hotspot_cells, sum(to_listings)::BIGINT AS hotspot_listings
FROM reached
GROUP BY ALL
