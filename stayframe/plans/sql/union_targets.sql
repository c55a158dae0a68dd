SELECT unnest(['GCP', 'AWS', 'Azure']) AS target, count(*) AS n_listings FROM listings WHERE city = 'Portland' AND bedrooms > 2
