SELECT r.row_id, listing_id, date, l.row_id AS listing_row_id, last_scraped,
       CASE WHEN NOT isnan(price) THEN price END AS price, cancellation_policy
FROM reviews r LEFT JOIN listings l ON l.id = listing_id AND last_scraped <= date
QUALIFY row_number() OVER (PARTITION BY r.row_id ORDER BY last_scraped DESC, l.row_id DESC) = 1
