SELECT reviewer_id, date, id, row_id, listing_id FROM reviews
QUALIFY row_number() OVER (PARTITION BY reviewer_id ORDER BY date DESC NULLS LAST, id DESC NULLS LAST, row_id DESC) = 1
