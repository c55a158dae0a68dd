SELECT step_no, action, ok, CASE WHEN is_filled THEN (SELECT count(*) FROM listings) ELSE 0 END AS n_rows
FROM (VALUES (1, 'exists', false, false), (2, 'open', false, false), (3, 'create', true, false),
             (4, 'append', true, true), (5, 'create', false, true), (6, 'exists', true, true),
             (7, 'open', true, true), (8, 'drop', true, false), (9, 'drop', false, false)
     ) steps(step_no, action, ok, is_filled)
