SELECT row_id, id, number_of_reviews, rank() OVER (ORDER BY number_of_reviews DESC) AS rank
FROM listings WHERE number_of_reviews >= 50
