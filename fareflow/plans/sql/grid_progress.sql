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
grid AS (SELECT departure_city, arrival_city, direct_only, flight_date FROM routes, dates)
SELECT departure_city, arrival_city, direct_only, count(*) AS n_planned,
       count(*) FILTER (WHERE 'file:/data/fare_snapshots/' || strftime(flight_date, '%Y-%m-%d') || '/2026-03-26/' || departure_city || '-' || arrival_city || '.csv' IN (SELECT path FROM snapshot_files)) AS n_finished,
       count(*) FILTER (WHERE 'file:/data/fare_snapshots/' || strftime(flight_date, '%Y-%m-%d') || '/2026-03-26/' || departure_city || '-' || arrival_city || '.csv' NOT IN (SELECT path FROM snapshot_files)) AS n_pending
FROM grid GROUP BY departure_city, arrival_city, direct_only
