SELECT host_id, min(host_name) AS host_name FROM listings GROUP BY host_id
