WITH fares AS (
  SELECT departure_city, arrival_city, flight_date, fetch_date, min(price) AS fare
  FROM offers WHERE price > 0
  GROUP BY departure_city, arrival_city, flight_date, fetch_date
),
leads AS (
  SELECT departure_city, arrival_city, flight_date - fetch_date AS lead_days, count(*) AS n_searches, median(fare) AS median_fare
  FROM fares GROUP BY departure_city, arrival_city, lead_days
)
SELECT *, rank() OVER (PARTITION BY departure_city, arrival_city ORDER BY median_fare) AS lead_rank
FROM leads
