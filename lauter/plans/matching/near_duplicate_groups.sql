-- uses: near_duplicate_names
WITH RECURSIVE links AS (
    SELECT left_id AS a, right_id AS b FROM near_duplicate_names
    UNION ALL
    SELECT right_id, left_id FROM near_duplicate_names
), reached (id, other_id) AS (
    SELECT a, a FROM links
    UNION
    SELECT id, b FROM reached JOIN links ON a = other_id
), clusters AS (
    SELECT id, min(other_id) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY id
)
SELECT
    id, name,
    min(id) OVER same_name AS group_id, count(*) OVER same_name AS group_size,
    cluster_id, cluster_size
FROM folded_listings
JOIN clusters USING (id)
WINDOW same_name AS (PARTITION BY country, postal_code, folded_name)
