WITH fares AS (
  SELECT departure_city, arrival_city, flight_date, data_get_time, min(price) AS fare
  FROM offers WHERE price > 0 GROUP BY ALL
)
SELECT p.page_id, f.fare AS known_fare, f.data_get_time AS known_at
FROM search_pages p ASOF LEFT JOIN fares f
  ON p.departure_city = f.departure_city AND p.arrival_city = f.arrival_city AND p.flight_date = f.flight_date
  AND p.fetched_at > f.data_get_time
