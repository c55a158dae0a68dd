WITH homes AS (
    SELECT * FROM listings WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_scraped DESC NULLS LAST, row_id DESC) = 1
)
SELECT host_id, min(host_name) AS host_name, count(*) AS n_listings,
       list(struct_pack(id, city, property_type, bedrooms) ORDER BY id) AS homes
FROM homes WHERE host_id IS NOT NULL GROUP BY host_id
