SELECT count(*) AS n_recent, count(*) FILTER (contains(cancellation_policy, 'strict')) AS n_strict,
       100 * n_strict / nullif(n_recent, 0) AS pct_strict
FROM listings
WHERE property_type = 'House' AND regexp_matches(lower(calendar_updated), 'today|yesterday|days')
