-- uses: location_summary
SELECT
    country, state,
    sum(n)::BIGINT AS total,
    sum(if(kind = 'micro', n, 0))::BIGINT AS n_micro,
    sum(if(kind = 'brewpub', n, 0))::BIGINT AS n_brewpub,
    sum(if(kind = 'large', n, 0))::BIGINT AS n_large,
    sum(if(kind NOT IN ('micro', 'brewpub', 'large', ''), n, 0))::BIGINT AS n_other,
    sum(if(kind IS NULL OR kind = '', n, 0))::BIGINT AS n_unknown,
    first(kind ORDER BY n DESC, kind) FILTER (kind <> '') AS top_type,
    max(n) FILTER (kind <> '') / total AS top_share
FROM (
    SELECT country, state, brewery_type AS kind, sum(brewery_count) AS n
    FROM location_summary
    GROUP BY ALL
)
GROUP BY country, state
