SELECT l.id, count(*) AS n_pairs, max(date) AS latest_date
FROM listings l JOIN reviews ON listing_id = l.id GROUP BY l.id
