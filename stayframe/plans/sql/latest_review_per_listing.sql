WITH houses AS (
    SELECT * FROM listings WHERE city = 'Portland' AND property_type = 'House' AND bedrooms > 3
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY row_id DESC) = 1
), latest AS (
    SELECT * FROM reviews
    QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY date DESC NULLS LAST, id DESC NULLS LAST, row_id DESC) = 1
)
SELECT houses.id, host_name, latest.id AS review_id, date AS review_date, reviewer_id, reviewer_name, comments
FROM houses JOIN latest ON listing_id = houses.id
