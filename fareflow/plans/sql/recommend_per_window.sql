WITH typed AS (
  SELECT *,
               CASE WHEN transit_city IS NULL OR regexp_matches(transit_city, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$') OR contains(transit_city, '直飞')
            OR regexp_replace(arrival_city, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '上海' THEN '直飞'
       WHEN contains(transit_city, '上海') THEN '上海中转' ELSE '其他中转' END AS flight_type,
               CASE WHEN regexp_matches(departure_time, '[0-9]{1,2}:[0-9]{2}') THEN lpad(regexp_extract(departure_time, '[0-9]{1,2}:[0-9]{2}'), 5, '0') END AS depart_clock
        FROM offers
),
windows AS (SELECT CAST(h AS INTEGER) AS window_from, CAST(h + 3 AS INTEGER) AS window_to FROM range(0, 24, 3) t(h)),
keyed AS (
  SELECT *, CASE flight_type WHEN '直飞' THEN 0 WHEN '上海中转' THEN 1 ELSE 2 END AS type_priority,
         coalesce(CAST(substr(depart_clock, 1, 2) AS INTEGER) >= window_from AND CAST(substr(depart_clock, 1, 2) AS INTEGER) < window_to, false) AS in_window,
         nullif(price, 0) AS known
  FROM typed, windows
),
best AS (
  SELECT *, row_number() OVER (PARTITION BY window_from, departure_city, arrival_city, flight_date, departure_time
                               ORDER BY type_priority, in_window DESC, known NULLS LAST, offer_id) AS rn
  FROM keyed
),
placed AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY window_from ORDER BY type_priority, in_window DESC, known NULLS LAST, offer_id) AS INTEGER) AS rank
  FROM best WHERE rn = 1
)
SELECT window_from, window_to, rank, offer_id, in_window, flight_type, departure_city, arrival_city, flight_date, departure_time, flight_no, transit_city, price
FROM placed WHERE rank <= 10
