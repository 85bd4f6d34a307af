WITH typed AS (
  SELECT *, trim(departure_city, E' \t\n\r 　') AS a, trim(arrival_city, E' \t\n\r 　') AS b
  FROM offers WHERE price > 0
),
placed AS (
  SELECT CASE WHEN length(a) = 3 THEN upper(a) ELSE coalesce(x.code, upper(a)) END AS origin,
         CASE WHEN length(b) = 3 THEN upper(b) ELSE coalesce(y.code, upper(b)) END AS destination,
         flight_date, fetch_date, price
  FROM typed LEFT JOIN city_codes x ON x.city = a LEFT JOIN city_codes y ON y.city = b
),
fares AS (
  SELECT origin, destination, flight_date, min(price) AS fare
  FROM (SELECT *, max(fetch_date) OVER (PARTITION BY origin, destination, flight_date) AS latest FROM placed)
  WHERE fetch_date = latest
  GROUP BY origin, destination, flight_date
)
SELECT f.origin, f.destination, f.flight_date, f.fare, g.flight_date AS best_date, g.fare AS best_fare, f.fare - g.fare AS saving
FROM fares f JOIN fares g ON f.origin = g.origin AND f.destination = g.destination AND abs(f.flight_date - g.flight_date) <= 3
QUALIFY row_number() OVER (
  PARTITION BY f.origin, f.destination, f.flight_date
  ORDER BY g.fare, abs(f.flight_date - g.flight_date), g.flight_date
) = 1
