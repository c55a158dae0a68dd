SELECT price_limit, row_number() OVER (PARTITION BY price_limit ORDER BY price, id NULLS FIRST, row_id) AS position,
       id, price, neighbourhood_cleansed, accommodates, smart_location, minimum_nights_avg_ntm
FROM listings
JOIN (VALUES (20, 1), (100, 7), (700, 31)) budgets(price_limit, nights)
  ON minimum_nights_avg_ntm = nights AND price <= price_limit
