SELECT reviewer_id, count(*) AS n_reviews, min(reviewer_name) AS reviewer_name,
       rank() OVER (ORDER BY count(*) DESC) AS rank
FROM reviews GROUP BY reviewer_id
