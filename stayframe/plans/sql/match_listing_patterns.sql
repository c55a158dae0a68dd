WITH found AS (
    SELECT 'recent' AS rule, row_id, id, regexp_extract_all(calendar_updated, '(?i)today|yesterday|days') AS matches
    FROM listings
    UNION ALL
    SELECT 'strict', row_id, id, regexp_extract_all(cancellation_policy, 'strict') FROM listings
    UNION ALL
    SELECT 'this_week', row_id, id, regexp_extract_all(calendar_updated, '(?i)^(today|yesterday|[1-6] days? ago)\n?$', 1)
    FROM listings
    UNION ALL
    SELECT 'zip_plus_four', row_id, id, regexp_extract_all(zipcode, '[0-9]{5}-[0-9]{4}') FROM listings
    UNION ALL
    SELECT 'by_cafe', row_id, id, regexp_extract_all(description, '(?i)(near|steps from) [^ ]+ CAFÉ') FROM listings
)
SELECT rule, row_id, id, matches[1] AS first_match, len(matches)::INT AS n_matches FROM found WHERE len(matches) > 0
