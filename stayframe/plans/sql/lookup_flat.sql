SELECT r.row_id AS review_row_id, l.row_id AS listing_row_id, listing_id, date, reviewer_id, host_name,
       neighbourhood_cleansed || ', ' || smart_location AS location
FROM reviews r JOIN listings l ON l.id IS NOT DISTINCT FROM listing_id
