SELECT * FROM (
  SELECT item_id, departure_city, arrival_city, flight_date, fetch_date, date_trunc('second', fetched_at) AS data_get_time, item_pos,
         coalesce(regexp_extract_all(flight_label, '[^\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')[1], '') AS flight_no, array_to_string(regexp_extract_all(flight_label, '[^\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')[2:], ' ') AS aircraft_type, airline_name, departure_time, departure_airport, departure_terminal,
         coalesce(regexp_extract_all(arrival_text, '[^\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')[1], '') AS arrival_time, (contains(arrival_text, '+1') OR contains(arrival_text, '次日') OR contains(lower(arrival_text), 'day')) AS arrival_next_day, arrival_airport, arrival_terminal, duration,
         coalesce(TRY_CAST(regexp_extract(translate(replace(replace(price_text, ',', ''), ' ', ''), '０１２３４５６７８９', '0123456789'), '([0-9]+)', 1) AS BIGINT), 0) AS price, CASE WHEN transfer_text IS NULL THEN '' WHEN contains(transfer_text, '上海') THEN '上海' ELSE regexp_extract(transfer_text, '转([\x{4E00}-\x{9FA5}]+)', 1) END AS transit_city
  FROM raw_items
) t
WHERE coalesce(flight_no, '') <> '' OR coalesce(departure_time, '') <> ''
