SELECT row_number() OVER (ORDER BY date DESC NULLS LAST, id DESC NULLS LAST, row_id DESC) AS position,
       row_id, id, listing_id, date
FROM reviews
