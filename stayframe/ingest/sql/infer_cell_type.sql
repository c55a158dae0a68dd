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
)
SELECT record_id, position::INT AS position, field, kind,
       CASE WHEN kind = 'int' THEN try_cast(numeral AS BIGINT) END AS long_value,
       CASE WHEN kind = 'double' THEN number END AS double_value,
       CASE WHEN kind = 'string' THEN cell END AS text_value
FROM typed WHERE position <= n_cells
