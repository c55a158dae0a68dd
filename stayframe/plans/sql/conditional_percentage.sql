SELECT 100 * count(*) FILTER (require_guest_phone_verification) / nullif(count(*), 0) AS pct_verifying
FROM listings WHERE bedrooms > 2
