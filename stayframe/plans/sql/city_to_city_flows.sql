WITH homes AS (
    SELECT * FROM listings WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_scraped DESC NULLS LAST, row_id DESC) = 1
), once AS (
    SELECT * FROM reviews WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY row_id DESC) = 1
), steps AS (
    SELECT reviewer_id, lag(smart_location) OVER in_order AS from_place, smart_location AS to_place,
           date - lag(date) OVER in_order AS days
    FROM once JOIN homes ON homes.id = listing_id
    WHERE reviewer_id IS NOT NULL AND date IS NOT NULL AND smart_location IS NOT NULL
    WINDOW in_order AS (PARTITION BY reviewer_id ORDER BY date, once.id)
)
SELECT from_place, to_place, count(*) AS n_moves, count(DISTINCT reviewer_id) AS n_travellers, avg(days) AS mean_days,
       count(*) / sum(count(*)) OVER (PARTITION BY from_place) AS share
FROM steps WHERE from_place <> to_place GROUP BY from_place, to_place
