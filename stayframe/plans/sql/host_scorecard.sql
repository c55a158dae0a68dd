WITH homes AS (
    SELECT * FROM listings WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_scraped DESC NULLS LAST, row_id DESC) = 1
), once AS (
    SELECT * FROM reviews WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY row_id DESC) = 1
), hosts AS (
    SELECT host_id, count(*) AS n_listings,
           avg(host_response_rate) FILTER (host_response_rate >= 0 AND NOT isnan(host_response_rate)) AS avg_response_rate
    FROM homes WHERE host_id IS NOT NULL GROUP BY host_id
), visits AS (
    SELECT host_id, once.id, reviewer_id, date, count(*) OVER (PARTITION BY host_id, reviewer_id) AS n_by_guest
    FROM once JOIN homes ON homes.id = listing_id
)
SELECT host_id, n_listings, avg_response_rate, count(id) AS n_reviews, count(DISTINCT reviewer_id) AS n_guests,
       count(DISTINCT reviewer_id) FILTER (n_by_guest >= 2) AS n_returning, max(date) AS latest_date
FROM hosts LEFT JOIN visits USING (host_id) GROUP BY ALL
