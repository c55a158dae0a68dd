SELECT row_id, listing_id, date FROM reviews
WHERE listing_id = (
    SELECT listing_id FROM reviews WHERE listing_id IS NOT NULL
    GROUP BY listing_id ORDER BY count(*) DESC, listing_id LIMIT 1
)
