SELECT * FROM listings
