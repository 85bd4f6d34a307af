WITH kept AS (SELECT min(offer_id) AS offer_id, * EXCLUDE (offer_id) FROM offers GROUP BY ALL),
parts AS (
  SELECT *,
    try_cast(nullif(regexp_extract(duration, '([0-9]*)(?:小时|h)', 1), '') AS INT) AS hours,
    try_cast(nullif(regexp_extract(duration, '([0-9]*)(?:分|m)', 1), '') AS INT) AS minutes,
    lpad(nullif(regexp_extract(departure_time, '[0-9]{1,2}:[0-9]{2}'), ''), 5, '0') AS clock
  FROM kept WHERE price > 0
),
rated AS (
  SELECT offer_id, departure_city, arrival_city, flight_date, price,
    60 * coalesce(hours, 0) + coalesce(minutes, 0) AS duration_min,
    greatest(0, 900 - clock_min, clock_min - 1079) AS minutes_off
  FROM (SELECT *, 60 * clock[1:2]::INT + clock[4:5]::INT AS clock_min FROM parts)
  WHERE (hours IS NOT NULL OR minutes IS NOT NULL) AND clock[1:2]::INT <= 23 AND clock[4:5]::INT <= 59
)
SELECT * FROM rated a
WHERE NOT EXISTS (
  SELECT 1 FROM rated b
  WHERE b.departure_city = a.departure_city AND b.arrival_city = a.arrival_city AND b.flight_date = a.flight_date
    AND b.price <= a.price AND b.duration_min <= a.duration_min AND b.minutes_off <= a.minutes_off
    AND (b.price < a.price OR b.duration_min < a.duration_min OR b.minutes_off < a.minutes_off)
)
