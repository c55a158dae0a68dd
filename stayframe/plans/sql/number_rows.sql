SELECT listing_id, date, id, row_id,
       row_number() OVER (PARTITION BY listing_id ORDER BY date NULLS FIRST, id NULLS FIRST, row_id) AS review_no
FROM reviews
