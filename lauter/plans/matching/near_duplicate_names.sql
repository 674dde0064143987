-- uses: folded_listings
WITH sets AS (
    SELECT
        id, country, postal_code,
        list_distinct([folded_name[i:i + 2] FOR i IN range(1, length(folded_name) - 1)]) AS grams
    FROM folded_listings
    WHERE length(folded_name) >= 3 AND country <> '' AND postal_code <> ''
)
SELECT
    a.id AS left_id, b.id AS right_id,
    len(list_intersect(a.grams, b.grams)) / len(list_distinct(a.grams || b.grams)) AS similarity
FROM sets AS a
JOIN sets AS b USING (country, postal_code)
WHERE a.id < b.id AND similarity >= 0.7
