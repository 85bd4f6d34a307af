WITH routes AS (
  SELECT o.city AS departure_city, d.city AS arrival_city, false AS direct_only
  FROM search_cities o, search_cities d WHERE o.role = 'origin' AND d.role = 'destination'
  UNION ALL
  SELECT o.city, h.city, true
  FROM search_cities o, search_cities h WHERE o.role = 'origin' AND h.role = 'hub'
)
SELECT * FROM routes
