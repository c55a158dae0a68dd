WITH winner AS (
    SELECT reviewer_id, min(reviewer_name) AS traveller
    FROM reviews WHERE reviewer_id IS NOT NULL
    GROUP BY reviewer_id ORDER BY count(*) DESC, reviewer_id LIMIT 1
)
SELECT row_number() OVER (ORDER BY date NULLS FIRST, r.id NULLS FIRST, r.row_id, l.row_id) AS seq,
       traveller, reviewer_name, date, neighbourhood_cleansed || ', ' || smart_location AS location
FROM reviews r JOIN winner USING (reviewer_id) JOIN listings l ON l.id = r.listing_id
