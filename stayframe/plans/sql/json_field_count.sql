WITH documents AS (
    -- json_valid lets a trailing comma pass, so that is looked for outside the strings.
    SELECT path, CASE WHEN json_valid(content) AND regexp_matches(content, '^\s*\{')
                       AND NOT regexp_matches(regexp_replace(content, '"([^"\\]|\\.)*"', '0', 'g'), ',\s*[\]}]')
                      THEN content END AS document
    FROM import_files WHERE ends_with(path, '.json')
)
SELECT path, len(list_distinct(json_keys(document)))::INT AS n_fields FROM documents
