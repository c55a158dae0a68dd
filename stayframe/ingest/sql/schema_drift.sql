WITH layouts AS (
    SELECT [coalesce(name, '') FOR name IN headers] AS headers, count(DISTINCT source_file) AS n_files,
           count(*) AS n_records
    FROM csv_records GROUP BY 1
), compared AS (
    SELECT *, first_value(headers) OVER (ORDER BY n_records DESC, headers) AS usual FROM layouts
)
SELECT headers, n_files, n_records, headers = usual AS is_usual,
       list_sort(list_distinct([name FOR name IN headers IF NOT list_contains(usual, name)])) AS added,
       list_sort(list_distinct([name FOR name IN usual IF NOT list_contains(headers, name)])) AS removed
FROM compared
