WITH homes AS (
    SELECT * FROM listings WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_scraped DESC NULLS LAST, row_id DESC) = 1
), reviewed AS (
    SELECT listing_id, count(DISTINCT id) AS n_reviews, max(date) AS latest_date FROM reviews GROUP BY listing_id
)
SELECT state, city, (row_number() OVER (PARTITION BY state, city ORDER BY n_reviews DESC, id))::INT AS rank,
       id, n_reviews, latest_date
FROM homes JOIN reviewed ON listing_id = id
WHERE n_reviews > 0
QUALIFY rank <= 5
