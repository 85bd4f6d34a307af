WITH codes AS (
  SELECT c.city, CASE WHEN length(c.city) = 3 THEN upper(c.city) ELSE coalesce(k.code, upper(c.city)) END AS code
  FROM (SELECT DISTINCT city FROM search_cities) c LEFT JOIN city_codes k ON k.city = c.city
)
SELECT city, code FROM codes
