SELECT row_id, id, calendar_updated FROM listings WHERE regexp_matches(lower(calendar_updated), 'today|yesterday|days')
