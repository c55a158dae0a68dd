SELECT count(*) AS n_listings FROM listings WHERE city = 'Portland' AND bedrooms > 2
