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
), fields AS (
    SELECT * FROM parsed WHERE field IS NOT NULL AND cell <> ''
    QUALIFY row_number() OVER (PARTITION BY record_id, field ORDER BY position) = 1
)
SELECT row_id, id, city, bedrooms FROM listings
UNION ALL BY NAME
SELECT r.source_file,
       min(try_cast(numeral AS BIGINT)) FILTER (field = 'id' AND number = floor(number)) AS id,
       min(cell) FILTER (field = 'city') AS city,
       min(try_cast(numeral AS INT)) FILTER (field = 'bedrooms' AND number = floor(number)) AS bedrooms
FROM csv_records r LEFT JOIN fields USING (record_id) GROUP BY record_id, r.source_file
