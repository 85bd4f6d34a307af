WITH usable AS (
  SELECT *,
    regexp_extract(departure_time, '[0-9]{1,2}:[0-9]{2}') AS leaves_at,
    regexp_extract(arrival_time, '[0-9]{1,2}:[0-9]{2}') AS arrives_at
  FROM (SELECT *, max(data_get_time) OVER (PARTITION BY departure_city, arrival_city, flight_date) AS latest FROM offers)
  WHERE data_get_time = latest AND price > 0
),
timed AS (
  SELECT *,
    CASE WHEN split_part(leaves_at, ':', 1)::INT < 24 AND split_part(leaves_at, ':', 2)::INT < 60
         THEN flight_date + to_minutes(split_part(leaves_at, ':', 1)::INT * 60 + split_part(leaves_at, ':', 2)::INT) END AS leaves,
    CASE WHEN split_part(arrives_at, ':', 1)::INT < 24 AND split_part(arrives_at, ':', 2)::INT < 60
         THEN flight_date + to_minutes(split_part(arrives_at, ':', 1)::INT * 60 + split_part(arrives_at, ':', 2)::INT)
              + to_days(CASE WHEN arrival_next_day OR contains(arrival_time, '+1') THEN 1 ELSE 0 END) END AS arrives
  FROM (SELECT * REPLACE (nullif(leaves_at, '') AS leaves_at, nullif(arrives_at, '') AS arrives_at) FROM usable)
),
trips AS (
  SELECT a.departure_city, b.arrival_city, a.flight_date, a.arrival_city AS connecting_city,
         a.offer_id AS first_offer_id, b.offer_id AS second_offer_id, a.price + b.price AS total_price
  FROM timed a JOIN timed b ON a.arrival_city = b.departure_city
    AND b.leaves BETWEEN a.arrives + INTERVAL 3 HOUR AND a.arrives + INTERVAL 24 HOUR
  WHERE a.departure_city <> a.arrival_city AND b.departure_city <> b.arrival_city AND a.departure_city <> b.arrival_city
  QUALIFY row_number() OVER (
    PARTITION BY a.departure_city, b.arrival_city, a.flight_date ORDER BY a.price + b.price, a.offer_id, b.offer_id
  ) = 1
),
through AS (
  SELECT departure_city, arrival_city, flight_date, min(price) AS through_price
  FROM usable GROUP BY departure_city, arrival_city, flight_date
)
SELECT * FROM trips LEFT JOIN through USING (departure_city, arrival_city, flight_date)
