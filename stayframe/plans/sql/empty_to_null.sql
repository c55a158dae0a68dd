SELECT record_id, len([cell FOR cell IN cells IF cell <> ''])::INT AS n_filled FROM csv_records
