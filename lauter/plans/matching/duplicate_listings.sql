-- uses: folded_listings
SELECT id, name, min(id) OVER same AS keep_id, count(*) OVER same AS group_size
FROM folded_listings
WHERE folded_name <> '' AND folded_city <> ''
WINDOW same AS (PARTITION BY country, state, folded_city, folded_name)
QUALIFY group_size > 1
