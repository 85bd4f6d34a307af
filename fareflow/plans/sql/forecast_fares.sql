WITH fares AS (
  SELECT departure_city, arrival_city, flight_date, fetch_date, floor((flight_date - fetch_date) / 7) AS band, min(price) AS fare
  FROM offers WHERE price > 0 AND fetch_date < DATE '2026-06-01'
  GROUP BY ALL
),
of_route AS (SELECT departure_city, arrival_city, median(fare) AS level FROM fares GROUP BY ALL),
of_destination AS (SELECT arrival_city, median(fare) AS level FROM fares GROUP BY ALL),
of_origin AS (SELECT departure_city, median(fare) AS level FROM fares GROUP BY ALL),
factors AS (
  SELECT band, (count(*) * median(fare / level) + 50) / (count(*) + 50) AS factor
  FROM fares JOIN of_route USING (departure_city, arrival_city) GROUP BY band
),
searches AS (
  SELECT DISTINCT departure_city, arrival_city, flight_date, fetch_date FROM offers WHERE fetch_date >= DATE '2026-06-01'
)
SELECT s.*, coalesce(r.level, d.level, o.level, (SELECT median(fare) FROM fares)) * coalesce(f.factor, 1) AS forecast
FROM searches s
LEFT JOIN of_route r USING (departure_city, arrival_city)
LEFT JOIN of_destination d ON d.arrival_city = s.arrival_city
LEFT JOIN of_origin o ON o.departure_city = s.departure_city
LEFT JOIN factors f ON f.band = floor((s.flight_date - s.fetch_date) / 7)
