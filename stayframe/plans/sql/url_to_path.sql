SELECT url, './csv_files' || nullif(regexp_extract(url, '^(?:[^:/?#]+:)?//[^/?#]*(/[^?#]*)', 1), '') AS path,
       regexp_extract(path, '(?s)(.*)/', 1) AS folder
FROM archive_files
