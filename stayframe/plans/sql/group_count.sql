SELECT listing_id, count(*) AS n_rows FROM reviews GROUP BY listing_id
