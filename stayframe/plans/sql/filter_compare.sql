SELECT row_id, id, price FROM listings WHERE price > 1000 AND NOT isnan(price)
