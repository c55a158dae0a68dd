SELECT row_id, neighbourhood_cleansed || ', ' || smart_location AS location FROM listings
