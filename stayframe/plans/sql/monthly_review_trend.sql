WITH homes AS (
    SELECT * FROM listings WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_scraped DESC NULLS LAST, row_id DESC) = 1
), once AS (
    SELECT * FROM reviews WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY row_id DESC) = 1
), busy AS (
    SELECT smart_location, date_trunc('month', date)::DATE AS month, count(*) AS n
    FROM once JOIN homes ON homes.id = listing_id
    WHERE date IS NOT NULL AND smart_location IS NOT NULL GROUP BY ALL
), calendar AS (
    SELECT smart_location, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
    FROM busy GROUP BY smart_location
)
SELECT smart_location, month, coalesce(n, 0) AS n_reviews,
       (sum(n_reviews) OVER (by_month ROWS 11 PRECEDING))::BIGINT AS trailing_12,
       lag(n_reviews, 12) OVER by_month AS year_ago
FROM calendar LEFT JOIN busy USING (smart_location, month)
WINDOW by_month AS (PARTITION BY smart_location ORDER BY month)
