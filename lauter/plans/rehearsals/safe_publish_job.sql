-- The dimension changes in step 3 only, and the summary in step 6 only.
-- uses: merge_upsert
WITH states AS (
    SELECT false AS merged, * FROM earlier_listings
    UNION ALL BY NAME
    SELECT true AS merged, * FROM merge_upsert
), dimensions AS (
    SELECT merged, count(*) AS n_rows, sum(('0x' || hash_merge[:8])::BIGINT) AS checksum
    FROM states
    GROUP BY merged
), summaries AS (
    SELECT
        merged,
        count(DISTINCT [country, state, city, brewery_type]) AS n_groups,
        count(id) AS total
    FROM states
    WHERE has_proper_encoding AND has_address
    GROUP BY merged
)
SELECT
    step, step IN (3, 6) AS succeeded,
    coalesce(n_rows, 0) AS dimension_rows, coalesce(checksum, 0)::BIGINT AS dimension_checksum,
    coalesce(n_groups, 0) AS summary_groups, coalesce(total, 0) AS summary_total
FROM range(1, 7) AS steps (step)
LEFT JOIN dimensions ON dimensions.merged = (step >= 3)
LEFT JOIN summaries ON summaries.merged = (step = 6)
