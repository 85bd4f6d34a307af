WITH routes AS (
  SELECT o.city AS departure_city, d.city AS arrival_city, false AS direct_only
  FROM search_cities o, search_cities d WHERE o.role = 'origin' AND d.role = 'destination'
  UNION ALL
  SELECT o.city, h.city, true
  FROM search_cities o, search_cities h WHERE o.role = 'origin' AND h.role = 'hub'
),
dates AS (
  SELECT CAST(DATE '2026-04-06' + CAST(i AS INTEGER) AS DATE) AS flight_date
  FROM range(0, 60, 1) t(i)
  WHERE DATE '2026-04-06' + CAST(i AS INTEGER) <= DATE '2026-04-06'
),
grid AS (SELECT departure_city, arrival_city, direct_only, flight_date FROM routes, dates),
pending AS (
  SELECT * FROM grid WHERE 'file:/data/fare_snapshots/' || strftime(flight_date, '%Y-%m-%d') || '/2026-03-26/' || departure_city || '-' || arrival_city || '.csv' NOT IN (SELECT path FROM snapshot_files)
),
codes AS (
  SELECT c.city, CASE WHEN length(c.city) = 3 THEN upper(c.city) ELSE coalesce(k.code, upper(c.city)) END AS code
  FROM (SELECT DISTINCT city FROM search_cities) c LEFT JOIN city_codes k ON k.city = c.city
)
SELECT g.departure_city, g.arrival_city, g.direct_only, g.flight_date,
       'https://flights.example.com/international/search/oneway-' || dc.code || '-' || ac.code || '?depdate=' || strftime(g.flight_date, '%Y-%m-%d') || '&cabin=y_s&adult=1&child=0&infant=0' AS url
FROM pending g JOIN codes dc ON dc.city = g.departure_city JOIN codes ac ON ac.city = g.arrival_city
