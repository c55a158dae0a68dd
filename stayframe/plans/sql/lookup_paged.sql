WITH paged AS (
    SELECT *, (row_number() OVER (PARTITION BY listing_id ORDER BY row_id) + 99) // 100 AS page_no FROM reviews
), nested AS (
    SELECT listing_id, page_no, list(struct_pack(row_id, date) ORDER BY row_id) AS found FROM paged GROUP BY ALL
)
SELECT row_id, id, coalesce(page_no, 1) AS page, coalesce(len(found), 0) AS n_matches, coalesce(found, []) AS matches
FROM listings LEFT JOIN nested ON id IS NOT DISTINCT FROM listing_id
