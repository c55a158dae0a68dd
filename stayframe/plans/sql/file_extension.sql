SELECT regexp_extract(path, '\.[a-zA-Z]+$') AS extension, count(*) AS n_files FROM import_files GROUP BY ALL
