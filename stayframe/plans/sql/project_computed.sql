SELECT row_id, id AS listing_id, CASE WHEN NOT isnan(cost) THEN cost END AS least_cost
FROM (SELECT *, price * minimum_nights_avg_ntm AS cost FROM listings)
