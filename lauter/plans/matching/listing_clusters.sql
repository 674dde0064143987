-- uses: current_listings
WITH RECURSIVE contacts AS (
    SELECT id, 'phone ' || phone AS contact
    FROM current_listings
    WHERE length(replace(phone, '+', '')) >= 7 AND trim(phone, '0+') <> ''
    UNION ALL
    SELECT id, 'site ' || rtrim(
        regexp_replace(lower(trim(website_url, ' ')), '^(https?://)?(www\.)?', ''), '/'
    ) AS contact
    FROM current_listings
    WHERE contains(contact, '.')
), reached (id, other_id) AS (
    SELECT id, id FROM current_listings
    UNION
    SELECT r.id, b.id
    FROM reached AS r
    JOIN contacts AS a ON a.id = r.other_id
    JOIN contacts AS b USING (contact)
)
SELECT id, min(other_id) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY id
