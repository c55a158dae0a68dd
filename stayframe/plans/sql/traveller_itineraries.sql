WITH homes AS (
    SELECT * FROM listings WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_scraped DESC NULLS LAST, row_id DESC) = 1
), once AS (
    SELECT * FROM reviews WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY row_id DESC) = 1
)
SELECT reviewer_id, row_number() OVER in_order AS seq, once.id AS review_id, date,
       neighbourhood_cleansed || ', ' || smart_location AS location,
       (date - lag(date) OVER in_order)::INT AS days_since_previous
FROM once LEFT JOIN homes ON homes.id = listing_id
WHERE reviewer_id IS NOT NULL
WINDOW in_order AS (PARTITION BY reviewer_id ORDER BY date NULLS FIRST, once.id)
