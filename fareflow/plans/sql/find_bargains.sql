WITH priced AS (
  SELECT * FROM (SELECT min(offer_id) AS offer_id, * EXCLUDE (offer_id) FROM offers GROUP BY ALL)
  WHERE price > 0 AND trim(flight_no, E' \t\n\r\f\v 　') <> ''
),
usual AS (
  SELECT departure_city, arrival_city, flight_no, median(price) AS usual_fare
  FROM priced GROUP BY ALL
),
newest AS (
  SELECT departure_city, arrival_city, flight_date, max(data_get_time) AS data_get_time
  FROM offers GROUP BY departure_city, arrival_city, flight_date
)
SELECT offer_id, departure_city, arrival_city, flight_date, flight_no, price, usual_fare, price / usual_fare AS price_share
FROM priced
JOIN newest USING (departure_city, arrival_city, flight_date, data_get_time)
JOIN usual USING (departure_city, arrival_city, flight_no)
WHERE price * 10 <= usual_fare * 7
