WITH cells AS (
    SELECT record_id, source_file, len(cells) AS n_cells, position, headers[position] AS field, cells[position] AS cell
    FROM (SELECT *, generate_subscripts(headers, 1) AS position FROM csv_records)
), numerals AS (
    SELECT *, CASE WHEN regexp_full_match(cell, '\$? *[+-]?(\d[\d,]*\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                   THEN regexp_replace(cell, '[$, ]', '', 'g') END AS numeral
    FROM cells
), parsed AS (
    SELECT *, CASE WHEN isfinite(try_cast(numeral AS DOUBLE)) THEN try_cast(numeral AS DOUBLE) END AS number
    FROM numerals
), typed AS (
    SELECT *, CASE WHEN cell IS NULL OR cell = '' THEN 'missing'
                   WHEN regexp_full_match(cell, '\$? *[+-]?\d+ *') AND try_cast(numeral AS BIGINT) IS NOT NULL THEN 'int'
                   WHEN number IS NOT NULL THEN 'double'
                   ELSE 'string' END AS kind
    FROM parsed
), counts AS (
    SELECT field, count(DISTINCT source_file) AS n_files,
           count(*) FILTER (kind = 'missing') AS n_missing, count(*) FILTER (kind = 'int') AS n_int,
           count(*) FILTER (kind = 'double') AS n_double, count(*) FILTER (kind = 'string') AS n_string
    FROM typed WHERE field IS NOT NULL GROUP BY field
)
SELECT field,
       CASE WHEN n_string > 0 OR n_int + n_double = 0 THEN 'string' WHEN n_double > 0 THEN 'double' ELSE 'bigint' END
           AS column_type,
       n_files, n_missing, n_int, n_double, n_string
FROM counts
