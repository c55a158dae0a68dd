SELECT row_id, id, price FROM listings WHERE price BETWEEN 50 AND 150
