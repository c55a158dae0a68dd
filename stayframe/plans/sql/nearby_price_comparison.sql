WITH homes AS (
    SELECT * FROM listings WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_scraped DESC NULLS LAST, row_id DESC) = 1
), kept AS (
    SELECT id, price, room_type, radians(latitude) AS lat, radians(longitude) AS lon
    FROM homes
    WHERE price > 0 AND isfinite(price) AND room_type IS NOT NULL AND latitude BETWEEN -90 AND 90
      AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0)
)
SELECT a.id, a.price, count(b.id) AS n_neighbours, avg(b.price) AS mean_neighbour_price
FROM kept a LEFT JOIN kept b
  ON a.room_type = b.room_type AND a.id <> b.id
 AND sin((a.lat - b.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ** 2
     <= sin(100 / 6371000 / 2) ** 2
GROUP BY a.id, a.price
