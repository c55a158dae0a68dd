SELECT count(*) AS n_listings
FROM listings
WHERE bedrooms > 2
  AND regexp_full_match(zipcode, '\$? *[+-]?(\d[\d,]*\.?\d*|\.\d+)([eE][+-]?\d+)? *')
  AND try_cast(regexp_replace(zipcode, '[$, ]', '', 'g') AS DOUBLE) BETWEEN 97201 AND 97210
