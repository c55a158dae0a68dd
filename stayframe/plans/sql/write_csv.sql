SELECT row_id, id, listing_id, date, reviewer_id, nullif(reviewer_name, '') AS reviewer_name,
       nullif(comments, '') AS comments
FROM reviews
