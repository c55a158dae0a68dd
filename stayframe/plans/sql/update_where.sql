SELECT row_id, id, CASE WHEN number_of_reviews >= 0 THEN number_of_reviews END AS number_of_reviews FROM listings
