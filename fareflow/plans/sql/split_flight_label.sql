SELECT item_id, coalesce(regexp_extract_all(flight_label, '[^\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')[1], '') AS flight_no, array_to_string(regexp_extract_all(flight_label, '[^\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')[2:], ' ') AS aircraft_type
FROM raw_items
