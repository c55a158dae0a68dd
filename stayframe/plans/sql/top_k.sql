SELECT (row_number() OVER (ORDER BY price DESC, row_id))::INT AS rank, row_id, id, price
FROM listings WHERE price >= 0 AND NOT isnan(price)
QUALIFY rank <= 10
