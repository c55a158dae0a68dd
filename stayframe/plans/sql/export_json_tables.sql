SELECT file_no || 'listings.json' AS file_name, count(*) AS n_rows, min(row_id) AS first_row_id, max(row_id) AS last_row_id
FROM (SELECT row_id, (row_number() OVER (ORDER BY row_id) + 999) // 1000 AS file_no FROM listings)
GROUP BY file_no
