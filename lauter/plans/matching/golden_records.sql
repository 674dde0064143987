-- uses: listing_clusters
WITH members AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY cluster_id, name) AS name_votes,
        count(*) OVER (PARTITION BY cluster_id, brewery_type) AS type_votes,
        count(*) OVER (PARTITION BY cluster_id, phone) AS phone_votes,
        count(*) OVER (PARTITION BY cluster_id, website_url) AS url_votes
    FROM listing_clusters
    JOIN current_listings USING (id)
), chosen AS (
    SELECT
        cluster_id, cluster_size,
        first(name ORDER BY name_votes DESC, name) FILTER (name <> '') AS name,
        first(brewery_type ORDER BY type_votes DESC, brewery_type) FILTER (brewery_type <> '')
            AS brewery_type,
        first(phone ORDER BY phone_votes DESC, phone) FILTER (phone <> '') AS phone,
        first(website_url ORDER BY url_votes DESC, website_url) FILTER (website_url <> '')
            AS website_url,
        first(id ORDER BY has_geolocation DESC, ingestion_timestamp DESC, id) AS location_id
    FROM members
    GROUP BY cluster_id, cluster_size
)
SELECT chosen.*, city, state, country, latitude, longitude
FROM chosen
JOIN current_listings ON id = location_id
