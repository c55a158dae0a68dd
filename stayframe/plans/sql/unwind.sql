SELECT row_id, generate_subscripts(amenities, 1)::INT AS position, id, unnest(amenities) AS amenity FROM listings
