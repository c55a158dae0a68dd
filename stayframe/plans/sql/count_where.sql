SELECT count(*) AS n_rows FROM reviews WHERE reviewer_id IS NULL
