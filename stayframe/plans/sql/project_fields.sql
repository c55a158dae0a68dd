SELECT id, bedrooms, accommodates, NULL::VARCHAR AS square_feet FROM listings
