WITH tested AS (
    SELECT *, coalesce(city = 'Portland' AND bedrooms > 2 AND bathrooms > 2 AND NOT isnan(bathrooms), false) AS is_large
    FROM listings
)
SELECT row_id, id, city, bedrooms, is_large OR require_guest_phone_verification AS require_guest_phone_verification,
       is_large AND tested.require_guest_phone_verification IS NOT TRUE AS changed
FROM tested
