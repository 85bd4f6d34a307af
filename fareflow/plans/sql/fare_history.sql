WITH daily AS (
  SELECT departure_city, arrival_city, flight_date, fetch_date,
         COUNT(*) AS n_offers,
         MIN(CASE WHEN price > 0 THEN price END) AS min_price
  FROM offers
  GROUP BY departure_city, arrival_city, flight_date, fetch_date
)
SELECT departure_city, arrival_city, flight_date, fetch_date, n_offers, min_price,
       LAG(fetch_date) OVER w AS prev_fetch_date,
       LAG(min_price) OVER w AS prev_min_price,
       min_price - LAG(min_price) OVER w AS price_change
FROM daily
WINDOW w AS (PARTITION BY departure_city, arrival_city, flight_date ORDER BY fetch_date)
