SELECT (row_number() OVER (ORDER BY number_of_reviews DESC, id NULLS FIRST, row_id))::INT AS rank,
       id, number_of_reviews, property_type, city, state
FROM listings WHERE number_of_reviews >= 0
QUALIFY rank <= 5
