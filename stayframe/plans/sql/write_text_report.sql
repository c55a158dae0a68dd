SELECT unnest(['GCP', 'AWS', 'Azure']) AS target, 'stays_' || price_limit AS query,
       regexp_replace(concat('Book out at listing #', id, ' in ', neighbourhood_cleansed, ' - ', smart_location,
                             ', which accommodates ' || accommodates || ' people'), '[\r\n]', ' ', 'g') AS line
FROM listings
JOIN (VALUES (20, 1), (100, 7), (700, 31)) budgets(price_limit, nights)
  ON minimum_nights_avg_ntm = nights AND price <= price_limit
