-- uses: current_listings
SELECT * FROM current_listings WHERE has_proper_encoding AND has_address
