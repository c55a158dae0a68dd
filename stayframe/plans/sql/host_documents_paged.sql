WITH homes AS (
    SELECT * FROM listings WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_scraped DESC NULLS LAST, row_id DESC) = 1
), paged AS (
    SELECT host_id, min(host_name) OVER host AS name, count(*) OVER host AS n_listings,
           (row_number() OVER (host ORDER BY id) + 99) // 100 AS page,
           struct_pack(id, city, property_type, bedrooms) AS home
    FROM homes WHERE host_id IS NOT NULL WINDOW host AS (PARTITION BY host_id)
)
SELECT host_id, name AS host_name, n_listings, page, list(home ORDER BY home.id) AS homes FROM paged GROUP BY ALL
