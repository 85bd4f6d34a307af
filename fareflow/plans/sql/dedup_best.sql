WITH ranked AS (
  SELECT *,
         CASE flight_type WHEN '直飞' THEN 0 WHEN '上海中转' THEN 1 ELSE 2 END AS type_priority,
         CASE WHEN coalesce(substr(depart_clock, 1, 2) IN ('15', '16', '17'), false) THEN 0 ELSE 1 END AS time_priority,
         coalesce(price, 999999) AS price_priority
  FROM (SELECT *,
               CASE WHEN transit_city IS NULL OR regexp_matches(transit_city, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$') OR contains(transit_city, '直飞')
            OR regexp_replace(arrival_city, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '上海' THEN '直飞'
       WHEN contains(transit_city, '上海') THEN '上海中转' ELSE '其他中转' END AS flight_type,
               CASE WHEN regexp_matches(departure_time, '[0-9]{1,2}:[0-9]{2}') THEN lpad(regexp_extract(departure_time, '[0-9]{1,2}:[0-9]{2}'), 5, '0') END AS depart_clock
        FROM offers) t
),
best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY departure_city, arrival_city, flight_date, departure_time ORDER BY type_priority, time_priority, price_priority, offer_id) AS rn FROM ranked
  ) WHERE rn = 1
)
SELECT departure_city, arrival_city, flight_date, departure_time, offer_id FROM best
