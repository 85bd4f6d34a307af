SELECT offer_id,
       CASE WHEN transit_city IS NULL OR regexp_matches(transit_city, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$') OR contains(transit_city, '直飞')
            OR regexp_replace(arrival_city, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '上海' THEN '直飞'
       WHEN contains(transit_city, '上海') THEN '上海中转' ELSE '其他中转' END AS flight_type
FROM offers
