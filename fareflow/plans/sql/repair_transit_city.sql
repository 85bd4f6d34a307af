WITH texts AS (
  SELECT DISTINCT transit_city,
    regexp_replace(transit_city, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', '') AS text
  FROM offers WHERE transit_city IS NOT NULL
),
found AS (
  SELECT transit_city, arg_max(city, length(city)) AS city
  FROM texts JOIN city_codes ON city <> '' AND starts_with(text, city) GROUP BY transit_city
)
SELECT offer_id, coalesce(f.city, o.transit_city) AS transit_city FROM offers o LEFT JOIN found f USING (transit_city)
