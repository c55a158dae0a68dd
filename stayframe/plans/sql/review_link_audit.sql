WITH homes AS (
    SELECT * FROM listings WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_scraped DESC NULLS LAST, row_id DESC) = 1
), actual AS (
    SELECT listing_id, count(*) AS n, count(DISTINCT id) AS n_distinct
    FROM reviews WHERE listing_id IS NOT NULL GROUP BY listing_id
)
SELECT coalesce(id, listing_id) AS listing_id,
       CASE WHEN id IS NULL THEN 'orphan'
            WHEN n IS NULL THEN 'unreviewed'
            WHEN coalesce(number_of_reviews, -1) < 0 THEN 'no_counter'
            WHEN number_of_reviews = n_distinct THEN 'match'
            ELSE 'mismatch' END AS status,
       number_of_reviews AS stored_count, coalesce(n, 0) AS n_rows, coalesce(n_distinct, 0) AS n_reviews
FROM homes FULL JOIN actual ON id = listing_id
