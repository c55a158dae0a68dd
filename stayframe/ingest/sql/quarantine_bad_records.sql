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
SELECT record_id, field AS problem, source_file, cell FROM fields
WHERE CASE WHEN field = 'id' THEN number = floor(number) AND try_cast(numeral AS BIGINT) IS NOT NULL
           WHEN field = 'price' THEN number IS NOT NULL
           WHEN field IN ('bedrooms', 'number_of_reviews') THEN number = try_cast(number AS INT)
           WHEN field = 'last_scraped' THEN try_cast(regexp_extract(cell, '^\d{4}-\d\d-\d\d$') AS DATE) IS NOT NULL
           WHEN field = 'require_guest_phone_verification' THEN cell IN ('t', 'true', 'f', 'false')
           ELSE true END IS NOT TRUE
UNION ALL
SELECT record_id, 'id', source_file, NULL FROM csv_records
WHERE record_id NOT IN (SELECT record_id FROM fields WHERE field = 'id')
UNION ALL
SELECT record_id, 'ragged', source_file, NULL FROM csv_records WHERE len(cells) <> len(headers)
