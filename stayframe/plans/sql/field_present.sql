WITH cells AS (
    SELECT record_id, source_file, len(cells) AS n_cells, position, headers[position] AS field, cells[position] AS cell
    FROM (SELECT *, generate_subscripts(headers, 1) AS position FROM csv_records)
), fields AS (
    SELECT * FROM cells WHERE field IS NOT NULL AND cell <> ''
    QUALIFY row_number() OVER (PARTITION BY record_id, field ORDER BY position) = 1
)
SELECT r.source_file, count(cell) AS n_with, count(*) - count(cell) AS n_without
FROM csv_records r LEFT JOIN fields ON fields.record_id = r.record_id AND field = 'accommodates'
GROUP BY r.source_file
