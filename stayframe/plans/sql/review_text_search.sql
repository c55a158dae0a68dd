WITH once AS (
    SELECT * FROM reviews WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY row_id DESC) = 1
), flagged AS (
    SELECT *, regexp_matches(lower(comments), 'refund|noisy|broken') AS hit FROM once WHERE listing_id IS NOT NULL
)
SELECT listing_id, count(*) AS n_reviews, count(*) FILTER (hit) AS n_matching,
       100 * n_matching / n_reviews AS pct_matching,
       first(id ORDER BY date DESC NULLS LAST, id DESC) FILTER (hit) AS latest_match_id
FROM flagged GROUP BY listing_id HAVING n_matching > 0
