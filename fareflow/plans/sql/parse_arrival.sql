SELECT item_id, coalesce(regexp_extract_all(arrival_text, '[^\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')[1], '') AS arrival_time, (contains(arrival_text, '+1') OR contains(arrival_text, '次日') OR contains(lower(arrival_text), 'day')) AS arrival_next_day
FROM raw_items
