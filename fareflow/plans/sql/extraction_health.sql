WITH texts AS (
  SELECT fetch_date, 'airline_name' AS field, airline_name AS text FROM raw_items
  UNION ALL SELECT fetch_date, 'flight_label' AS field, flight_label AS text FROM raw_items
  UNION ALL SELECT fetch_date, 'departure_time' AS field, departure_time AS text FROM raw_items
  UNION ALL SELECT fetch_date, 'departure_airport' AS field, departure_airport AS text FROM raw_items
  UNION ALL SELECT fetch_date, 'departure_terminal' AS field, departure_terminal AS text FROM raw_items
  UNION ALL SELECT fetch_date, 'arrival_text' AS field, arrival_text AS text FROM raw_items
  UNION ALL SELECT fetch_date, 'arrival_airport' AS field, arrival_airport AS text FROM raw_items
  UNION ALL SELECT fetch_date, 'arrival_terminal' AS field, arrival_terminal AS text FROM raw_items
  UNION ALL SELECT fetch_date, 'duration' AS field, duration AS text FROM raw_items
  UNION ALL SELECT fetch_date, 'price_text' AS field, price_text AS text FROM raw_items
  UNION ALL SELECT fetch_date, 'transfer_text' AS field, transfer_text AS text FROM raw_items
),
daily AS (
  SELECT fetch_date, field, count(*) AS n_items,
         count(*) FILTER (text IS NULL OR regexp_matches(text, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS n_blank
  FROM texts GROUP BY fetch_date, field
)
SELECT fetch_date, field, n_items, n_blank, n_blank / n_items AS blank_share,
       lag(n_blank / n_items) OVER (PARTITION BY field ORDER BY fetch_date) AS previous_share
FROM daily
