WITH homes AS (
    SELECT * FROM listings WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_scraped DESC NULLS LAST, row_id DESC) = 1
), flagged AS (
    SELECT *, property_type = 'House' AND regexp_matches(lower(calendar_updated), 'today|yesterday|days') AS is_recent,
           price > 1000 AND NOT isnan(price) AND host_response_rate >= 0 AND NOT isnan(host_response_rate) AS is_premium
    FROM homes
)
SELECT CASE grouping(state, city) WHEN 0 THEN 'city' WHEN 1 THEN 'state' ELSE 'all' END AS level, state, city,
       count(*) AS n_listings, count(*) FILTER (bedrooms > 2) AS n_large,
       100 * count(*) FILTER (is_recent AND contains(cancellation_policy, 'strict'))
           / nullif(count(*) FILTER (is_recent), 0) AS pct_strict,
       avg(host_response_rate) FILTER (is_premium) AS premium_response_rate
FROM flagged GROUP BY ROLLUP (state, city)
