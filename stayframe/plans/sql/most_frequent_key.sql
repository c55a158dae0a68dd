SELECT reviewer_id, count(*) AS n_rows, min(reviewer_name) AS name
FROM reviews WHERE reviewer_id IS NOT NULL
GROUP BY reviewer_id ORDER BY n_rows DESC, reviewer_id LIMIT 1
