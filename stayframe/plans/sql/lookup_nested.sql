WITH nested AS (
    SELECT listing_id, list(struct_pack(row_id, date) ORDER BY row_id) AS found FROM reviews GROUP BY listing_id
)
SELECT row_id, id, coalesce(len(found), 0) AS n_matches, coalesce(found, []) AS matches
FROM listings LEFT JOIN nested ON id IS NOT DISTINCT FROM listing_id
