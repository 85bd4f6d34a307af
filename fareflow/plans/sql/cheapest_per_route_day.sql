SELECT departure_city, arrival_city, flight_date, offer_id, price_key FROM (
  SELECT departure_city, arrival_city, flight_date, offer_id, coalesce(price, 999999) AS price_key,
         row_number() OVER (PARTITION BY departure_city, arrival_city, flight_date ORDER BY coalesce(price, 999999), offer_id) AS rn
  FROM offers
) t WHERE rn = 1
