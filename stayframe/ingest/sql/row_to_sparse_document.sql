WITH cells AS (
    SELECT record_id, source_file, len(cells) AS n_cells, position, headers[position] AS field, cells[position] AS cell
    FROM (SELECT *, generate_subscripts(headers, 1) AS position FROM csv_records)
), fields AS (
    SELECT * FROM cells WHERE field IS NOT NULL AND cell <> ''
    QUALIFY row_number() OVER (PARTITION BY record_id, field ORDER BY position) = 1
)
SELECT record_id, count(field)::INT AS n_fields,
       coalesce(list(struct_pack(field, cell) ORDER BY position) FILTER (field IS NOT NULL), []) AS entries
FROM csv_records LEFT JOIN fields USING (record_id) GROUP BY record_id
