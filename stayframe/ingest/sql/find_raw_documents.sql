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
SELECT record_id, min(cell) FILTER (field = 'id') AS id, min(number) FILTER (field = 'price') AS price,
       min(cell) FILTER (field = 'city') AS city, min(cell) FILTER (field = 'accommodates') AS accommodates,
       min(cell) FILTER (field = 'square_feet') AS square_feet
FROM fields GROUP BY record_id
HAVING price BETWEEN 20 AND 700
   AND min(number) FILTER (field = 'minimum_nights_avg_ntm') = 1
   AND min(number) FILTER (field = 'number_of_reviews') >= 0
