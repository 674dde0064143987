-- The current listings with name and city reduced to lower-case letters and numbers.
-- uses: current_listings
SELECT
    *,
    regexp_replace(lower(strip_accents(name)), '[^\pL\pN]', '', 'g') AS folded_name,
    regexp_replace(lower(strip_accents(city)), '[^\pL\pN]', '', 'g') AS folded_city
FROM current_listings
