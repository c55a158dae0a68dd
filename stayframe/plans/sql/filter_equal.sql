SELECT row_id, id, city FROM listings WHERE minimum_nights_avg_ntm = 1
