SELECT avg(price) AS mean_price FROM listings WHERE price >= 0 AND NOT isnan(price)
