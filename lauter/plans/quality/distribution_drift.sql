-- uses: dimension_rows
WITH runs AS (
    SELECT
        run_id, count(*) AS size,
        lag(run_id) OVER (ORDER BY run_id) AS previous_run_id,
        lead(run_id) OVER (ORDER BY run_id) AS next_run_id,
        count(*) / lag(count(*)) OVER (ORDER BY run_id) AS volume_ratio
    FROM listing_records
    GROUP BY run_id
), shares AS (
    SELECT run_id, next_run_id, attribute, [content] AS boxed, count(*) / any_value(size) AS part
    FROM dimension_rows
        UNPIVOT INCLUDE NULLS (content FOR attribute IN (brewery_type, country, state, city))
    JOIN runs USING (run_id)
    GROUP BY ALL
)
SELECT
    run_id, attribute, previous_run_id, volume_ratio,
    sum(abs(coalesce(part, 0) - coalesce(earlier_part, 0))) / 2 AS distance,
    count(*) FILTER (earlier_part IS NULL) AS n_new,
    count(*) FILTER (part IS NULL) AS n_lost
FROM shares
FULL JOIN (SELECT next_run_id AS run_id, attribute, boxed, part AS earlier_part FROM shares)
    USING (run_id, attribute, boxed)
JOIN runs USING (run_id)
WHERE previous_run_id IS NOT NULL
GROUP BY ALL
