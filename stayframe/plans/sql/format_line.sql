SELECT row_id, regexp_replace(concat(reviewer_name, ' on ', date, ': ', comments), '[\r\n]', ' ', 'g') AS line
FROM reviews
