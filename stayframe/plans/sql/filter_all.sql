SELECT row_id, id, bedrooms FROM listings WHERE city = 'Portland' AND property_type = 'House' AND bedrooms > 3
